"""Replace personal data and secrets in texts by surrogates of the same kind.

A surrogate is drawn from a keyed digest of the entity, so an entity has the same one wherever it
occurs, and only the holder of the key can tell which. It keeps the form: digits stay digits, Latin,
Greek and Cyrillic letters keep their case and script, letters of other scripts become Latin ones, card
numbers keep their network and a valid check digit, and a person keeps title and gender. A name found
behind a title is replaced wherever else the document has it, too. A check over all entities redraws a
surrogate that another entity has or that is itself in the corpus. Surrogates grow with the attempts, so
that a form with few variants does not run out of them.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.llm.storage import table_store

# Titles by gender; the name behind one is a person.
MALE_TITLES = "Mr|Herr|Señor|Monsieur|Signor|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Madame|Signora|Госпожа"
# Made-up people get a given name of their gender and script, and a family name of three syllables.
GIVEN_NAMES = {
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Nils Oscar Paul Robert Simon Thomas Victor".split(),
    ("female", "latin"): "Anna Berta Clara Diana Emma Flora Greta Helena Ida Julia Karin Laura Maria Nina Olga Paula Rosa Sara Teresa Vera".split(),
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Николай Олег Павел Роман Сергей Тимур Юрий".split(),
    ("female", "cyrillic"): "Алла Белла Вера Галина Дарья Елена Зоя Ирина Лидия Мария Нина Ольга Полина Раиса Софья Юлия".split(),
}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va".split(),
    "cyrillic": "ба бе бо ва ве во га го да де до ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то".split(),
}

#: The decimal digits of all scripts, each script's from 0 to 9.
DIGITS = "".join(chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd")

_TITLE = rf"(?:{MALE_TITLES}|{FEMALE_TITLES})\.? "
# A name has at least two letters; these words are none, even if they follow one directly.
_NOT_NAMES = "I|A|The|He|She|It|We|You|They|And|But|Or|In|On|At|Of|To|For|Is|Was|Has|Der|Die|Das|Und"
_NAME = rf"(?!(?:{_NOT_NAMES})(?![\p{{L}}\p{{M}}]))\p{{Lu}}['’]?[\p{{L}}\p{{M}}]++(?:['’-][\p{{L}}\p{{M}}]{{2,}}+)*+"
_BETWEEN = r"(?: \p{Lu}\.| (?:van|von|der|den|de|del|della|la|da|di|dos|bin|al|zu))*+ "
PERSON = rf"(?<!\w){_TITLE}(?:\p{{Lu}}\. ?)*+{_NAME}(?:{_BETWEEN}{_NAME}){{0,3}}"
# The name of a secret can be part of a longer one, as in DB_PASSWORD, apiKeyProd or "token_2".
_SECRET = (
    r"(?i:password|passwd|passphrase|pwd|secret|token|(?:api|access|private)[_-]?key)(?:[_.-]\w{1,40}|\d{1,3}|(?<=[a-z])[A-Z]\w{0,40})?+"
    r"[\"']?[ ]{0,2}(?::=|=>|[=:])[ ]{0,2}[\"']?"
)
# What stands in front of a number that its form alone does not give away.
_LABEL = (
    r"(?i:(?:account|acct|customer|passport|identity|id|tax|insurance|social security|licen[cs]e|card|phone|mobile)[ _-]?(?:number|num|no|nr)"
    r"|account|iban|ssn|passport|phone|mobile|tel|fax)[\"']?[.]?[ ]?[:#=]?[ ]?[\"']?"
)
#: What each kind of entity looks like, apart from names.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": rf"{_SECRET}[\w+/.~!@#$%^*=-]{{5,}}[\w+/~@#$%^*=-]",
    "access key": r"(?<!\w)A[KS]IA[A-Z0-9]{16}(?!\w)",
    "card": r"(?<![\w.])(?:\d{4}(?:[ -]?\d{4}){3}(?:[ -]?\d{3})?|3[47]\d\d[ -]?\d{6}[ -]?\d{5}|3[0689]\d\d[ -]?\d{6}[ -]?\d{4}|4\d{12})(?!\w)",
    "bank account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    # Telephone, identity and account numbers.
    "number": r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3,4}[ .-]?\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)"
    r"|(?<!\w)(?:\+?\d{1,3}[ .-])?\d{3} \d{3}[ -]\d{4}(?!\w)|(?<!\w)0\d(?:[ .]\d\d){4}(?!\w)|(?<!\w)0\d{2,4}(?: \d{3,4} \d{3,4}|[ /-]\d{5,8})(?!\w)"
    rf"|(?<!\w)\d{{3}}-\d\d-\d{{4}}(?!\w)|(?<!\w)(?=[A-Z]{{0,3}}\d)(?<={_LABEL})[A-Z]{{0,3}}\d(?:[ -]?\d){{5,33}}+(?!\w)",
}
#: Kinds whose spellings differ in separators only.
NUMBERS = ("card", "number", "bank account")
SEPARATORS = " .()/-"
ANY_PATTERN = "(?U)" + "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Characters that mark a text worth searching; one without any of them has no entity.
HINT = rf"[@\p{{Nd}}]|A[KS]IA|{_SECRET}|{_TITLE}"


def _kind(found: Column) -> Column:
    # Numbers come last: what they look like depends on the words in front of them.
    kind = F.when(found != "", "number")
    for name, pattern in reversed([x for x in PATTERNS.items() if x[0] != "number"]):
        kind = F.when(found.rlike(f"(?U)^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _names(text: Column) -> Column:
    """The words of all names behind a title, each with its ``word`` and ``kind``."""

    def words(person: Column) -> Column:
        name = F.regexp_extract_all(F.regexp_replace(person, f"^{_TITLE}", ""), F.lit(_NAME), F.lit(0))
        forename = F.when(person.rlike(f"^(?:{MALE_TITLES})\\.? "), "forename, male").otherwise("forename, female")
        return F.transform(name, lambda word, k: F.struct(word.alias("word"), F.when(k + 1 < F.size(name), forename).otherwise("surname").alias("kind")))

    found = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(f"(?U){PERSON}"), F.lit(0)), words))
    return F.when(text.rlike(_TITLE), F.array_sort(F.array_distinct(found))).otherwise(F.array().cast("array<struct<word:string,kind:string>>"))


def _name_kind(names: Column, found: Column) -> Column:
    """Which part of a name a word is, also in capitals; null for others."""
    return F.get(F.filter(names, lambda x: found.isin(x["word"], F.upper(x["word"]))), F.lit(0))["kind"]


def _parts(kind: Column, found: Column) -> tuple[Column, Column]:
    """The part of an entity that stays in front of it (the name of a secret, a country code) and the rest, in ASCII digits."""
    front = F.when(kind == "secret", F.regexp_extract(found, f"(?U)^{_SECRET}", 0)).when(kind == "bank account", F.substring(found, 1, 2))
    front = F.coalesce(front.when(kind == "number", F.regexp_extract(found, r"^\+\d{1,3}(?=[ .(-])", 0)).when(kind == "access key", F.substring(found, 1, 4)), F.lit(""))
    return front, F.translate(F.substring(found, F.length(front) + 1, F.length(found)), DIGITS, "0123456789" * (len(DIGITS) // 10))


def _same(kind: Column, value: Column) -> Column:
    """What an entity's spellings have in common: digits and letters for numbers, lower case for the others but secrets."""
    return F.when(kind.isin(*NUMBERS), F.regexp_replace(value, "[ .()/-]", "")).when(kind.isin("secret", "access key"), value).otherwise(F.lower(value))


def _draw(digest: Column, place: Column, choices: Column) -> Column:
    """A pick from an array by two bytes of a digest."""
    number = F.conv(F.substring(digest, F.pmod(place * 4, F.lit(61)) + 1, F.lit(4)), 16, 10).cast("int")
    return F.get(choices, F.pmod(number, F.size(choices)))


def _reshaped(kind: Column, value: Column, digest: Column) -> Column:
    """Every letter and digit drawn anew; other characters stay."""
    hexadecimal = value.rlike("^[0-9a-f]+$")

    def letters(first: str, last: str) -> Column:
        return F.array(*(F.lit(chr(c)) for c in range(ord(first), ord(last) + 1)))

    def redrawn(character: Column, at: Column) -> Column:
        # Separators do not count, so that a number stays the same in all its spellings.
        place = F.when(kind.isin(*NUMBERS), F.length(F.translate(F.substring(value, F.lit(1), at), SEPARATORS, ""))).otherwise(at)
        return (
            F.when(character.between("0", "9"), _draw(digest, place, letters("0", "9")))
            .when(character.between("a", "f") & hexadecimal, _draw(digest, place, letters("a", "f")))
            .when(character.between("a", "z"), _draw(digest, place, letters("a", "z")))
            .when(character.between("A", "Z"), _draw(digest, place, letters("A", "Z")))
            .when(character.between("а", "я"), _draw(digest, place, letters("а", "я")))
            .when(character.between("А", "Я"), _draw(digest, place, letters("А", "Я")))
            .when(character.between("α", "ω"), _draw(digest, place, letters("α", "ω")))
            .when(character.between("Α", "Ω"), _draw(digest, place, letters("Α", "Ρ")))
            .when(character.rlike(r"\p{Lu}"), _draw(digest, place, letters("A", "Z")))
            .when(character.rlike(r"[\p{L}\p{M}\p{N}]"), _draw(digest, place, letters("a", "z")))
            .otherwise(character)
        )

    return F.array_join(F.transform(F.split(value, ""), redrawn), "")


def _checked(number: Column) -> Column:
    """A card number with its last digit made valid."""
    digits = F.split(F.regexp_replace(number, r"\D", ""), "")
    count = F.size(digits)
    doubled = F.transform(F.slice(digits, F.lit(1), count - 1), lambda d, k: F.when((count - k) % 2 == 0, 2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, F.lit(1), F.length(number) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def surrogate(kind: Column, found: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity as it is written in a text; each attempt gives another one."""
    front, value = _parts(kind, found)
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, _same(kind, value), attempt.cast("string")), 256)

    def shaped(x: Column) -> Column:
        # Every character needs the digest, which is worked out before.
        return F.struct(x["value"].alias("value"), x["digest"].alias("digest"), _reshaped(kind, x["value"], x["digest"]).alias("shaped"))

    parts = _once(F.struct(value.alias("value"), digest.alias("digest")), shaped)
    return F.concat(front, _once(parts, lambda x: _made(kind, x, attempt)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _made(kind: Column, x: Column, attempt: Column) -> Column:
    """The part of a surrogate behind its front, from the entity's parts, digest and redrawn characters."""
    value, digest, shaped = x["value"], x["digest"], x["shaped"]
    # A value without letters and digits is told apart by a number alone; others get one if their form seems used up.
    size = F.when(shaped == value, attempt + 4).when(attempt > 1, attempt).otherwise(0)
    number = F.substring(F.translate(digest, "abcdef", "012345"), F.lit(1), size)

    def name(script: str) -> Column:
        def made_up(size: Column) -> Column:
            syllables = F.array(*map(F.lit, SYLLABLES[script]))
            return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), size), lambda k: _draw(digest, k, syllables)), ""))

        male, female = (_draw(digest, F.lit(0), F.array(*map(F.lit, GIVEN_NAMES[gender, script]))) for gender in ("male", "female"))
        forename = F.concat(F.when(kind == "forename, male", male).otherwise(female), F.when(attempt > 0, F.concat(F.lit("-"), made_up(attempt + 1))).otherwise(""))
        return F.when(kind == "surname", made_up(attempt + 4)).otherwise(forename)

    person = F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))
    octets = [F.pmod(F.conv(F.substring(digest, k, 4), 16, 10).cast("int"), F.lit(256)).cast("string") for k in (1, 5, 9)]
    return (
        F.when(kind == "email", F.concat(F.substring_index(shaped, "@", 1), number, F.regexp_replace(F.regexp_extract(shaped, "@.*", 0), r"\.[^.]*$", ".example")))
        .when(kind == "card", _checked(F.when(value.startswith("3"), F.concat(F.substring(value, 1, 2), F.substring(shaped, F.lit(3), F.length(shaped)))).otherwise(F.concat(F.substring(value, 1, 1), F.substring(shaped, F.lit(2), F.length(shaped))))))
        .when(kind == "address", F.concat(F.concat_ws(".", F.lit("10"), *octets), F.when(attempt > 1, F.concat(F.lit("-"), number)).otherwise("")))
        .when(kind.isin("surname", "forename, male", "forename, female"), F.when(value == F.upper(value), F.upper(person)).otherwise(person))
        .otherwise(F.concat(shaped, number))
    )


def check_surrogates(entities: DataFrame, key: str, store) -> DataFrame:
    """Entities that need another attempt to have a surrogate of their own: ``kind``, ``same`` and ``attempt``.

    ``entities`` has the distinct ``kind`` and ``same`` of the corpus, and one spelling, ``found``.
    """
    tried = entities.withColumn("attempt", F.lit(0))
    while True:
        made = tried.withColumn("made", surrogate(F.col("kind"), F.col("found"), F.col("attempt"), key))
        made = store(made.withColumn("made", _same(F.col("kind"), _parts(F.col("kind"), F.col("made"))[1])))
        real = entities.select("kind", F.col("same").alias("made"), F.lit(True).alias("real"))
        first = Window.partitionBy("kind", "made").orderBy("same")
        judged = made.join(real, ["kind", "made"], "left").withColumn("again", F.col("real").isNotNull() | (F.row_number().over(first) > 1))
        tried = store(judged.select("kind", "same", "found", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"), "again"))
        if tried.where("again").isEmpty():
            return tried.where("attempt > 0").select("kind", "same", "attempt")
        tried = tried.drop("again")


def replace_private(documents: DataFrame, key: str) -> DataFrame:
    """Replace all personal data and secrets in texts.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``text`` with surrogates, and ``n_replaced``, in which neighbouring words of a name count once. Finds the
    kinds in ``PATTERNS``, and people whom the document names behind a title at least once. Null texts stay null.
    """
    store = table_store(documents.sparkSession, "surrogates")
    rows = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(f"{ANY_PATTERN}|{PERSON}"), F.lit(False)).alias("private"))
    texts = rows.where("private").select("doc_id", "text", F.monotonically_increasing_id().alias("row"), _names(F.col("text")).alias("names"))
    # A document is searched for the names it has, too, longer ones before those that they begin with.
    words = F.sort_array(F.flatten(F.transform("names", lambda x: F.array(x["word"], F.upper(x["word"])))), asc=False)
    named = F.concat(F.lit(f"{ANY_PATTERN}|(?<!\\w)(?:"), F.array_join(words, "|"), F.lit(r")(?!\w)"))
    texts = texts.withColumn("pattern", F.when(F.size("names") > 0, named).otherwise(ANY_PATTERN))
    found = F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
    pieces = F.arrays_zip(F.split("text", F.col("pattern"), -1).alias("before"), found.alias("found"), F.concat(F.array(F.lit(None).cast("string")), found).alias("last"))
    cut = texts.select("doc_id", "row", "names", F.posexplode(pieces).alias("at", "x")).select("doc_id", "row", "names", "at", "x.before", "x.found", "x.last")
    part = _name_kind(F.col("names"), F.col("found"))
    goes_on = part.isNotNull() & _name_kind(F.col("names"), F.col("last")).isNotNull() & (F.col("before") == " ")
    cut = cut.select("doc_id", "row", "at", "before", "found", F.coalesce(part, _kind(F.col("found"))).alias("kind"), F.coalesce(goes_on, F.lit(False)).alias("goes_on"))
    cut = store(cut.withColumn("same", _same(F.col("kind"), _parts(F.col("kind"), F.col("found"))[1])))
    entities = store(cut.where("kind is not null").groupBy("kind", "same").agg(F.min("found").alias("found")))
    again = check_surrogates(entities, key, store)
    replaced = surrogate(F.col("kind"), F.col("found"), F.coalesce("attempt", F.lit(0)), key)
    made = cut.where("kind is not null").join(again, ["kind", "same"], "left").withColumn("made", replaced).drop("attempt")
    # The end of a text has no entity and needs no partner.
    made = made.unionByName(cut.where("kind is null"), allowMissingColumns=True)
    parts = F.array_sort(F.collect_list(F.struct("at", F.concat("before", F.coalesce("made", "found", F.lit(""))).alias("part"))))
    joined = made.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_join(F.transform(parts, lambda x: x["part"]), "").alias("text"), F.count_if(F.col("made").isNotNull() & ~F.col("goes_on")).alias("n_replaced"))
    return rows.where("not private").select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced")).union(joined.select("doc_id", "text", "n_replaced"))
