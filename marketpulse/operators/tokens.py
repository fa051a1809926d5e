"""Search tokens of many texts, with a custom dictionary of any size.

Names repeat, so each distinct text is tokenized once. A text only needs the
dictionary's words that it contains: both sides meet on the words' first
characters, as a join, and the text is then split with its own few words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions import text as X

KEY = 4  # first characters by which words are looked up; shorter words are found whole


def starts(text: Column) -> Column:
    """The distinct runs of 1 to ``KEY`` characters in a text."""
    runs = F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.transform(
        F.sequence(F.lit(1), F.lit(KEY)), lambda size: F.substr(text, at, size)))
    return F.array_distinct(F.flatten(runs))


def tokens_of(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``text, tokens`` for the distinct, non-null values of the only column of ``texts``.

    ``words`` are those of ``sources.tables.custom_words``: one column ``word``, lower-cased.
    """
    texts = texts.toDF("text").where("text IS NOT NULL").distinct()
    low = texts.select("text", F.lower("text").alias("low")).where(F.length("low") > 0)
    keyed = low.select("text", "low", F.explode(starts(F.col("low"))).alias("key"))
    found = (keyed.join(words.select("word", F.substring("word", 1, KEY).alias("key")), "key")
             .where(F.contains("low", "word")).select("text", "word"))
    own = found.unionByName(texts.withColumn("word", F.lit(None).cast("string"))).groupBy("text").agg(
        F.collect_set("word").alias("words"))
    return own.select("text", X.tokenize("text", F.col("words")).alias("tokens"))


def with_tokens(rows: DataFrame, words: DataFrame, text: str = "sku_name") -> DataFrame:
    """``rows`` with the ``tokens`` of a text column; none for a null text."""
    names = tokens_of(rows.select(text), words).withColumnsRenamed({"text": "_text", "tokens": "_tokens"})
    return rows.join(names, F.col(text) == F.col("_text"), "left").select(
        *rows.columns, F.coalesce("_tokens", F.array().cast("array<string>")).alias("tokens"))
