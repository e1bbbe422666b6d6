"""JSON shape checks for stored text."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that starts with "{" and ends with "}" (surrounding white space allowed).
_OBJECT_SHAPE = r"^\s*\{[\s\S]*\}\s*$"
# Name of the field that holds a text's length.
_LENGTH = "_length"


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the session of ``df`` read JSON objects that repeat a key; the last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def _with_length(text: Column) -> Column:
    """Text as the first item of a list that ends with its length.

    JSON readers stop at the end of the first value; an object with anything
    behind it leaves another list.
    """
    return F.concat(F.lit("["), text, F.lit(","), F.length(text), F.lit("]"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def object_items(text: Column, fields: Iterable[str] = ()) -> Column:
    """Text read as a list of JSON objects that ends with the text's length, with ``fields`` as VARIANT.

    ``is_complete`` tells whether the text was exactly one object; it is then the first item.
    """
    items = F.concat(F.lit("["), text, F.lit(f',{{"{_LENGTH}":'), F.length(text), F.lit("}]"))
    kinds = ", ".join([*(f"`{name}`: variant" for name in fields), f"`{_LENGTH}`: bigint"])
    return F.from_json(items, f"array<struct<{kinds}>>", {"allowSingleQuotes": "false"})


def is_complete(items: Column, text: Column) -> Column:
    """Whether the text behind ``items`` was exactly one complete JSON object."""
    return F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1))[_LENGTH] == F.length(text)), F.lit(False))


def is_object(text: Column) -> Column:
    """Whether text is exactly one complete JSON object."""
    return _once(F.struct(object_items(text).alias("items"), text.alias("text")), lambda x: is_complete(x["items"], x["text"]))


def json_text(value: Column) -> Column:
    """A JSON value that is text; null for all other kinds."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_number(value: Column) -> Column:
    """A JSON value that is a number, NaN included, as a double; null for all other kinds, quoted numbers too."""
    return F.when(~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), F.try_variant_get(value, "$", "double"))


def parse_object(text: Column) -> Column:
    """Parse text that is exactly one complete JSON object into a VARIANT.

    Empty, truncated or otherwise unparsable text, text with anything before
    or after the object, and JSON that is not an object give NULL.
    """
    def first(items: Column) -> Column:
        whole = (F.try_variant_get(items, "$[1]", "int") == F.length(text)) & F.try_variant_get(items, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(items, "$[0]", "variant"))

    return F.when(text.rlike(_OBJECT_SHAPE), _once(F.try_parse_json(_with_length(text)), first))
