"""Text expressions: phone masking, key renaming and search tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_phone(phone: Column | str) -> Column:
    """First four characters followed by exactly six asterisks; null stays null."""
    p = _col(phone)
    return F.when(p.isNotNull(), F.concat(F.substring(p, 1, 4), F.lit("******")))


def snake_to_camel(name: Column) -> Column:
    """``consignee_tel`` -> ``consigneeTel``; a name without ``_`` is unchanged."""
    parts = F.split(name, "_")
    return F.array_join(
        F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(F.initcap(p))), "")


def camel_case_keys(m: Column | str) -> Column:
    """Rename every key of a map from snake_case to lowerCamelCase."""
    return F.transform_keys(_col(m), lambda k, _v: snake_to_camel(k))


def token_pattern(words: Column) -> Column:
    """Java regex whose successive matches are the search tokens, given an array of custom words.

    At each position the first alternative that matches wins: a custom word
    (longest first), else one Han character, else a maximal run of other
    letters and digits. Everything else only separates tokens.
    """
    def quoted(word: Column) -> Column:
        return F.concat(F.lit(r"\Q"), F.replace(word, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))

    known = F.filter(F.transform(words, lambda word: F.lower(F.trim(word))), lambda word: F.length(word) > 0)
    longest_first = F.reverse(F.array_sort(F.transform(known, lambda word: F.struct(F.length(word).alias("size"), word.alias("word")))))
    rest = F.array(F.lit(r"\p{IsHan}"), F.lit(r"[\p{L}\p{N}&&[^\p{IsHan}]]+"))
    return F.array_join(F.concat(F.transform(longest_first, lambda word: quoted(word["word"])), rest), "|")


def tokenize(text: Column | str, custom_words: Column | list[str]) -> Column:
    """Search tokens of a text, in order, repeats kept; null text gives no tokens.

    ``custom_words`` are the few that matter: a list, or an array column with each text's own
    (see ``operators.tokens``, which finds those in a dictionary of any size).
    """
    if not isinstance(custom_words, Column):
        custom_words = F.array(*map(F.lit, custom_words)).cast("array<string>")
    return F.coalesce(F.regexp_extract_all(F.lower(_col(text)), token_pattern(custom_words), F.lit(0)),
                      F.array().cast("array<string>"))
