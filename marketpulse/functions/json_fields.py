"""Reading fields out of client JSON text.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps each value's JSON type, so a device id sent as a number can be told
apart from one sent as a string. Every accessor is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integral JSON values as VARIANT reports them.
_INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_body(body: Column | str) -> Column:
    """VARIANT of a JSON text with a hash of the text behind it, as an array of two; null when the text can't be parsed.

    The parser ignores what follows a value. Here anything after the text's first value
    breaks the array or takes the hash's place, which ``is_json_object`` notices. The
    parsed value is used as it is: a condition around it would parse every text twice.
    """
    body = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]")))


def is_json_object(body: Column | str, parsed: Column | str) -> Column:
    """True when the whole text is one JSON value and its first non-blank character opens an object.

    The prefix test is cheaper than asking VARIANT for the whole document's
    schema, which would walk large unknown members.
    """
    body = F.col(body) if isinstance(body, str) else body
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    whole = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(body)
    return F.coalesce(whole & F.regexp_like(body, F.lit(r"^\s*\{")), F.lit(False))


def members(parsed: Column | str) -> Column:
    """All members of a parsed object, by name."""
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    return F.try_variant_get(parsed, "$[0]", "map<string,variant>")


def _path(key: str) -> str:
    return f"$[0]['{key}']"


def member(parsed: Column | str, key: str) -> Column:
    """The member ``key`` as a VARIANT (null when absent)."""
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    return F.try_variant_get(parsed, _path(key), "variant")


def member_type(parsed: Column | str, key: str) -> Column:
    """JSON type name of a member: STRING, BIGINT, DECIMAL(..), OBJECT<..>, VOID..."""
    return F.schema_of_variant(member(parsed, key))


def member_text(parsed: Column | str, key: str) -> Column:
    """A member as text: strings as they are, numbers as their digits, null when absent or null."""
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    return F.try_variant_get(parsed, _path(key), "string")


def member_is_string(parsed: Column | str, key: str) -> Column:
    """True when the member is present and a JSON string."""
    return F.coalesce(member_type(parsed, key) == F.lit("STRING"), F.lit(False))


def member_whole_number(parsed: Column | str, key: str, cast_to: str = "int") -> Column:
    """A member that is a JSON integer, or text holding a whole number; else null."""
    typ = member_type(parsed, key)
    text = member_text(parsed, key)
    return (F.when(typ.isin(*_INTEGRAL_TYPES), text.try_cast(cast_to))
            .when((typ == F.lit("STRING")) & F.regexp_like(text, F.lit(r"^[+-]?\d+\z")),
                  text.try_cast(cast_to)))


def member_json_integer(parsed: Column | str, key: str, cast_to: str = "bigint") -> Column:
    """A member only when it is a JSON integer (text that looks like one is not)."""
    typ = member_type(parsed, key)
    return F.when(typ.isin(*_INTEGRAL_TYPES), member_text(parsed, key).try_cast(cast_to))


def json_type(value: Column) -> Column:
    """JSON type of a VARIANT: string, number, boolean, object, array or null."""
    typ = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (F.when(typ == "STRING", "string").when(typ == "BOOLEAN", "boolean").when(typ == "VOID", "null")
            .when(typ.startswith("OBJECT"), "object").when(typ.startswith("ARRAY"), "array").otherwise("number"))
