"""Mix document sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent between 0 (all sources
alike) and 1 (as they come). The exponent is bisected until the mixture is as even as wanted and no
source is repeated too often. Each source then gives its weight of the token budget: its documents
are read in one pseudo-random order after another, and the last pass ends where the budget does. All
passes are dealt over blocks of equal size, each of which holds the sources in their target shares.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.llm.storage import table_store

#: Tokens of a block of the mixture.
BLOCK_TOKENS = 1_000_000
#: Exponents that one pass over the source totals tries, which is five halvings at once.
TRIES = 31
PASSES = 7


@dataclass(frozen=True)
class MixtureTarget:
    """What the mixture must meet.

    ``evenness`` is the wanted entropy of the weights as a share of the highest possible one, and
    ``max_repetition`` the most often that any source may be read. ``budget_tokens`` is the size of the
    mixture; without it, it is just large enough that every document is read at least once.
    """

    evenness: float = 1.0
    max_repetition: float = 4.0
    budget_tokens: int | None = None


def count_tokens(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fit_exponent(totals: DataFrame, target: MixtureTarget) -> tuple[float, float]:
    """Smallest exponent that meets the target, and the sum of the weights before they are normalised.

    ``totals`` has the positive ``tokens`` of each source. Only sums over the sources are fetched.
    """
    size = totals.agg(F.count("*").alias("n"), F.min("tokens").alias("least"), F.max("tokens").alias("most")).first()
    if not size["n"]:
        return 1.0, 1.0
    share = F.col("tokens") / F.lit(float(size["most"]))
    smallest = size["least"] / size["most"]
    low, high, total = 0.0, 1.0, 1.0
    for _ in range(PASSES):
        tries = [low + (high - low) * k / (TRIES + 1) for k in range(TRIES + 2)]
        sums = totals.agg(*(F.sum(f(x)) for x in tries for f in (lambda x: F.pow(share, F.lit(x)), lambda x: F.pow(share, F.lit(x)) * F.log(share)))).first()

        def fits(k: int) -> bool:
            weight, logs, x = sums[2 * k], sums[2 * k + 1], tries[k]
            entropy = math.log(weight) - x * logs / weight
            # The source with the fewest tokens is repeated most.
            budget = target.budget_tokens / size["most"] if target.budget_tokens else weight
            repeated = budget * smallest ** (x - 1) / weight
            return repeated <= target.max_repetition + 1e-9 and entropy <= target.evenness * math.log(size["n"]) + 1e-9

        first = next((k for k in range(TRIES + 2) if fits(k)), TRIES + 1)
        high, total = tries[first], sums[2 * first]
        if first == 0:
            break
        low = tries[first - 1]
    return high, total


def _order(epoch: Column, doc_id: Column, mark: Column) -> Column:
    """Place of a document in a pass over its source: a number from 0 to 2^63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("order"), epoch, doc_id, mark), 1)


def plan_mixture(documents: DataFrame, target: MixtureTarget, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """How often each source is read, from ``doc_id``, ``mark``, ``source`` and ``tokens``.

    The long ``mark`` tells rows without an id apart; it is null for the others.

    Returns a row per source: ``source``, ``documents``, ``tokens``, ``weight``, ``quota`` (tokens it
    gives), ``epochs`` (whole passes), ``cut`` (the first document that the last, partial pass leaves
    out; null without one) and ``blocks`` of the whole mixture.
    """
    store = table_store(documents.sparkSession, "mixture-plan")
    totals = store(documents.groupBy("source").agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens")))
    filled = totals.where("tokens > 0")
    exponent, total = fit_exponent(filled, target)
    most = filled.agg(F.max("tokens")).first()[0] or 1
    budget = target.budget_tokens or round(most * total)
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(float(most)), F.lit(exponent)) / F.lit(total)).otherwise(0.0)
    quota = F.round(F.col("weight") * budget).cast("long")
    if target.budget_tokens is None:
        quota = F.greatest(quota, F.col("tokens"))
    plan = totals.withColumn("weight", weight).withColumn("quota", quota).withColumn(
        "epochs", F.when(F.col("tokens") > 0, F.floor(F.col("quota") / F.greatest("tokens", F.lit(1)))).otherwise(1)
    ).withColumn("rest", F.when(F.col("tokens") > 0, F.col("quota") - F.col("epochs") * F.col("tokens")).otherwise(0))
    plan = store(plan)
    # The partial pass: find the piece of the order in which the budget ends, then the document in it.
    pieces = F.ceil(F.col("tokens_all") / block_tokens)
    partial = plan.where("rest > 0").select(F.struct("source").alias("key"), F.col("tokens").alias("tokens_all"), "epochs", "rest")
    ordered = documents.select(F.struct("source").alias("key"), "doc_id", "mark", "tokens").join(partial, "key").withColumn(
        "place", F.struct(_order(F.col("epochs"), F.col("doc_id"), F.col("mark")).alias("order"), "doc_id", "mark")
    ).withColumn("piece", F.floor(F.col("place.order") / F.lit(2.0**63) * pieces))
    sums = ordered.groupBy("key", "piece").agg(F.sum("tokens").alias("piece_tokens"), F.first("rest").alias("rest"))
    running = sums.withColumn("upto", F.sum("piece_tokens").over(Window.partitionBy("key").orderBy("piece")))
    last = store(running.where("upto > rest and upto - piece_tokens <= rest").select("key", "piece", (F.col("rest") - F.col("upto") + F.col("piece_tokens")).alias("left")))
    within = ordered.join(last, ["key", "piece"]).withColumn("upto", F.sum("tokens").over(Window.partitionBy("key").orderBy("place")))
    cuts = within.where(F.col("upto") > F.col("left")).groupBy("key").agg(F.min("place").alias("cut"))
    blocks = F.lit(max(1, math.ceil(budget / block_tokens)))
    return store(plan.withColumn("key", F.struct("source")).join(cuts, "key", "left").select("source", "documents", "tokens", "weight", "quota", "epochs", "cut", blocks.alias("blocks")))


def deal_documents(documents: DataFrame, plan: DataFrame, mark: Column) -> DataFrame:
    """Repeat or leave out the rows of ``documents`` as planned; ``mark`` is that of the plan.

    Keeps all columns and adds the struct ``mixed``: ``epoch`` (pass over the source, from 0), ``block``
    of the mixture, and ``turn``, by which the rows of a block are ordered. A column of the name
    ``mixed`` is replaced.
    """
    columns = [name for name in documents.columns if name != "mixed"]
    rows = documents.select(F.struct(*(F.col(f"`{name}`") for name in columns)).alias("row"), mark.alias("mark"), F.struct("source").alias("key"))
    joined = rows.join(plan.select(F.struct("source").alias("key"), F.struct("epochs", "cut", "quota", "tokens", "blocks").alias("plan")), "key")
    doc_id = F.col("row.doc_id")
    order = _order(F.col("plan.epochs"), doc_id, F.col("mark"))
    once_more = F.coalesce(F.struct(order.alias("order"), doc_id.alias("doc_id"), "mark") < F.col("plan.cut"), F.lit(False))
    copies = F.col("plan.epochs") + once_more.cast("long")
    dealt = joined.withColumn("epoch", F.explode(F.when(copies > 0, F.sequence(F.lit(0).cast("long"), copies - 1))))
    passes = F.greatest(F.col("plan.quota") / F.greatest("plan.tokens", F.lit(1)), F.lit(1e-9))
    reached = (F.col("epoch") + _order(F.col("epoch"), doc_id, F.col("mark")) / F.lit(2.0**63)) / passes
    block = F.least(F.floor(reached * F.col("plan.blocks")), F.col("plan.blocks") - 1)
    turn = F.xxhash64(F.lit("turn"), "epoch", doc_id, "mark")
    return dealt.select("row.*", F.struct("epoch", block.alias("block"), turn.alias("turn")).alias("mixed"))


def mix_sources(documents: DataFrame, target: MixtureTarget, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The mixture as a reading list: one row for each time that a document is read.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns ``doc_id``,
    ``source``, ``tokens``, ``epoch``, ``block`` and ``turn``. Null is a source like any other, null and
    empty texts have no tokens, and a source without tokens is read once.
    """
    store = table_store(documents.sparkSession, "mixture")
    mark = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("mark")
    counted = store(documents.select("doc_id", mark, "source", count_tokens(F.col("text")).alias("tokens")))
    return deal_documents(counted, plan_mixture(counted, target, block_tokens), F.col("mark")).select("doc_id", "source", "tokens", "mixed.*")
