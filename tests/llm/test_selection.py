"""URL rules, source mixing, nearest codes and surrogates."""

from __future__ import annotations

import re

import numpy as np

from farelab.llm.hamming_search import nearest_vectors
from farelab.llm.mixing import MixtureTarget, mix_sources
from farelab.llm.surrogates import replace_private
from farelab.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def test_longest_rule_decides(spark):
    urls = [None, "", "example.com/en/", "http://example.com", "HTTPS://A.Example.COM/en/1?x=/", "http://www.example.com/en/", "x://b.net/es/#a", "x://net/e", "x://bnet/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("example.com/en/", "block"),
        ("www.example.com/en/", "allow"), ("net/es/", "block"), (None, "allow"), (None, "allow"),
    ]
    assert got[4].host == "a.example.com" and got[4].path == "/en/1"


def test_sources_reach_their_weights(spark):
    rows = [(k, "a b c d", "large" if k % 10 else None) for k in range(1000)] + [(-1, None, "empty")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(documents, MixtureTarget(evenness=1.0, max_repetition=3.0), block_tokens=500).toPandas()
    assert set(mixed["doc_id"]) == {r[0] for r in rows}
    tokens = mixed.groupby("source", dropna=False)["tokens"].sum()
    assert tokens["large"] == 3600 and abs(tokens[tokens.index.isna()].iloc[0] - 1200) <= 4
    assert not mixed.duplicated(["doc_id", "epoch"]).any()
    half = mix_sources(documents, MixtureTarget(budget_tokens=2000), block_tokens=500).toPandas()
    assert 1990 <= half["tokens"].sum() <= 2000


def test_nearest_codes_are_exact(spark):
    vectors = np.random.default_rng(5).normal(size=(300, 64)).round(3)
    vectors[50:90] = vectors[50]
    rows = [(k, x.tolist()) for k, x in enumerate(vectors)] + [(900, None), (901, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id % 10 = 0"), k=5, shard_codes=100, block_queries=7).toPandas()
    assert set(got["vec_id"]) == set(range(0, 300, 10))
    for query, found in got.groupby("vec_id"):
        apart = ((vectors > 0) != (vectors[query] > 0)).sum(1)
        want = [k for k in np.lexsort((np.arange(300), apart)) if k != query][:5]
        assert found.sort_values("rank")["neighbour_id"].tolist() == want


def test_surrogates_keep_kind_and_coreference(spark):
    # Made-up people, numbers and credentials.
    texts = ["Mr. John Smith, a.b@x.org", "Mr Smith: A.b@X.org, 10.1.2.3", "token = \"1beb58b8af68\" 4111 1111 1111 1111", None, "", "nothing 4.0."]
    got = [r.text for r in replace_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    assert got[3:] == texts[3:]
    assert not re.search(r"Smith|x\.org|10\.1\.2\.3|1beb58b8af68|4111 1111 1111 1111", " ".join(got[:3]), re.IGNORECASE)
    assert re.fullmatch(r"Mr\. \w+ (\w+), (\S+)", got[0])[1] == re.match(r"Mr (\w+)", got[1])[1]
    assert got[0].split(", ")[1] == re.search(r"\S+@\S+(?=,)", got[1])[0].lower()
    digits = [int(d) for d in re.sub(r"\D", "", got[2].split('" ')[1])]
    assert len(digits) == 16 and sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def test_surrogates_of_values_without_variants(spark):
    # Made-up credentials and numbers: blanks, other scripts, and more short addresses than a letter has variants.
    hidden = ["________", "--------", "密码密码密码", "μυστικό", "пароль", "٥٥٥-١٢٣-٤٥٦٧"]
    texts = [f"Password: {x}" for x in hidden[:-1]] + [f"call {hidden[-1]}"] + [f"{a}@{b}.org" for a in "abcdefghijklmnopqrstuvwxyz0123" for b in "abcdefghijklmnopqrstuvwxyz0123"]
    got = [r.text for r in replace_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    assert len(set(got)) == len(texts) and not set(got) & set(texts)
    assert all(x not in y.split() for x, y in zip(hidden, got))


def test_surrogates_of_later_mentions_and_other_forms(spark):
    # Made-up people, numbers and credentials.
    hidden = [
        "DB_PASSWORD=hunter2hunter", '"password": "hunter2hunter"', "apiKeyProd: hunter2hunter", "call 555 123 4567 now", "3782 822463 10005", "378282246310005",
        "SSN 078-05-1120", "account number: 1234567890", "DE89 3704 0044 0532 0130 00", "phone: 5551234567",
    ]
    texts = ["Mr John Smith called. Smith said SMITH's wife knows John, not Smithson.", "Smith and John are free here.", *hidden]
    rows = replace_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    got = [r.text for r in rows]
    first, last = re.match(r"Mr (\S+) (\w+) called", got[0]).groups()
    assert got[0] == f"Mr {first} {last} called. {last} said {last.upper()}'s wife knows {first}, not Smithson."
    assert got[1] == texts[1] and [r.n_replaced for r in rows] == [4, 0] + [1] * len(hidden)
    assert not re.search("hunter2|123.?4567|822463|078-05|1234567890|3704 0044", " ".join(got[2:]))
    assert got[2].startswith("DB_PASSWORD=") and got[3].startswith('"password": "')
    assert got[6].replace(" ", "") == got[7] and re.sub(r"\D", "", got[5]) == re.sub(r"\D", "", got[11])


def test_long_hosts_and_all_rules_match_a_plain_search(spark):
    hosts = ["example.com", "a.b.www.example.com", "net", "x.net", "com", "xcom", ".".join(["a"] * 30000) + ".example.com"]
    pages = [(i, f"http://{host}{path}") for i, (host, path) in enumerate((h, p) for h in hosts for p in ["", "/", "/en/a", "/es/", "/e"])]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
    for row in got.collect():
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if ("." + row.host).endswith("." + h) and row.path.startswith(p)]
        assert (row.rule, row.verdict) == (max(fits)[1:] if fits else (None, "allow"))


def test_rows_without_ids_fill_their_quota(spark):
    rows = [(None, "a b c", "unknown")] * 1000 + [(k, "a b c", "known") for k in range(1000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), MixtureTarget(budget_tokens=3000), block_tokens=500)
    tokens = mixed.groupBy("source").sum("tokens").toPandas().set_index("source").iloc[:, 0]
    assert all(1490 <= tokens[name] <= 1500 for name in ("known", "unknown"))


def test_long_private_texts_end(spark):
    # Made-up addresses, names and numbers, repeated until they are far longer than real ones.
    parts = ["a@b" + ".c" * 20_000, "Mr " + "Ab " * 10_000, "Mr A" + "-Bcd" * 10_000, "token=" + "x9" * 20_000, "account 1" + " 2" * 20_000, "AB12" + " 3456" * 10_000, "1.2." * 10_000, "+1" + " 23" * 10_000]
    documents = spark.createDataFrame(list(enumerate(parts)), "doc_id long, text string")
    got = {r.doc_id: r for r in replace_private(documents, "key").collect()}
    assert len(got) == len(parts) and got[0].n_replaced == 1 and "a@b" not in got[0].text
