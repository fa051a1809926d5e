"""Sale search: typing and tokenizing warehouse sale rows, keyword match,
BM25 relevance, paging, facets and buyer shares.

Search runs over one day's rows. Corpus statistics for BM25 (row count,
mean length, rows holding each keyword token) are one global aggregate: a
single row joined back to the hits, so its size never grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions import numbers as N
from marketpulse.functions import text as X
from marketpulse.operators import ordering as ORD
from marketpulse.operators.tokens import with_tokens

K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6

SALE_COLUMNS = ("user_id", "sku_id", "user_gender", "user_age", "user_level", "sku_price", "sku_name",
                "sku_tm_id", "sku_category1_id", "sku_category2_id", "sku_category3_id",
                "sku_category1_name", "sku_category2_name", "sku_category3_name", "spu_id",
                "sku_num", "order_count", "order_amount", "dt")


# After the relevance order, rows tied on score, user and SKU are ordered by
# these columns so that pages are reproducible.
TIEBREAK = ("sku_num", "order_amount", "user_age", "user_gender", "sku_price")


def rank_order(columns=TIEBREAK) -> list[Column]:
    """Relevance order: score descending, then user and SKU ids ascending as text,
    then the tiebreak columns among ``columns``."""
    return [F.desc("score"), F.asc("user_id"), F.asc("sku_id")] + \
        [F.asc_nulls_first(c) for c in TIEBREAK if c in columns]


def typed(rows: DataFrame) -> DataFrame:
    """The export's typing: age as int, price and amount as finite numbers, order count as bigint."""
    exprs = {
        "user_age": N.whole_number("user_age", "int"),
        "sku_price": N.decimal_double("sku_price"),
        "order_amount": N.decimal_double("order_amount"),
        "order_count": N.whole_number("order_count", "bigint"),
    }
    return rows.select(*[exprs.get(c, F.col(c)).alias(c) for c in SALE_COLUMNS])


def export_rows(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Typed, tokenized sale rows in the searchable table's column order."""
    return with_tokens(typed(rows), words)


def keyword_tokens(words: DataFrame, keyword: str | None) -> list[str]:
    """Distinct tokens of a keyword, found with the dictionary ``words`` exactly like those of product names."""
    if keyword is None:
        return []
    low = F.lower(F.lit(keyword))
    own = [row.word for row in words.where(F.contains(low, "word")).collect()]
    row = words.sparkSession.range(1).select(F.array_distinct(X.tokenize(F.lit(keyword), own)).alias("t")).first()
    return row.t


def matches(tokens: Column | str, query_tokens: list[str]) -> Column:
    """True when every query token is one of the row's tokens; never for no query tokens."""
    if not query_tokens:
        return F.lit(False)
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    cond = F.lit(True)
    for t in query_tokens:
        cond = cond & F.array_contains(tokens, F.lit(t))
    return F.coalesce(cond, F.lit(False))


def hits(rows_with_tokens: DataFrame, query_tokens: list[str]) -> DataFrame:
    return rows_with_tokens.where(matches("tokens", query_tokens))


def corpus_stats(rows_with_tokens: DataFrame, query_tokens: list[str]) -> DataFrame:
    """One row: N, avgdl and, per query token, the rows holding it (``n_0``, ``n_1``...)."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.avg(F.size("tokens").cast("double")).alias("avgdl")]
    aggs += [F.count_if(F.array_contains("tokens", F.lit(t))).alias(f"n_{i}") for i, t in enumerate(query_tokens)]
    return rows_with_tokens.agg(*aggs)


def word_statistics(rows_with_tokens: DataFrame) -> DataFrame:
    """What relevance needs of each day: ``dt, token, rows, length``.

    ``rows`` counts the rows with the token. The entry of the empty token has the day's rows and all their tokens' number.
    """
    held = rows_with_tokens.select("dt", F.size("tokens").cast("bigint").alias("length"), F.explode(
        F.concat(F.array(F.lit("")), F.array_distinct("tokens"))).alias("token"))
    return held.groupBy("dt", "token").agg(F.count("*").alias("rows"), F.sum("length").alias("length"))


def stored_stats(day_statistics: DataFrame, query_tokens: list[str]) -> DataFrame:
    """``corpus_stats`` of a day from its ``word_statistics``: only the entries of the query's tokens are read."""
    entries = day_statistics.where(F.col("token").isin("", *query_tokens))

    def of(token: str, value: Column) -> Column:
        return F.coalesce(F.max(F.when(F.col("token") == token, value)), F.lit(0))

    aggs = [of("", F.col("rows")).alias("n_rows"),
            F.max(F.when(F.col("token") == "", F.col("length").cast("double") / F.col("rows"))).alias("avgdl")]
    return entries.agg(*aggs, *[of(t, F.col("rows")).alias(f"n_{i}") for i, t in enumerate(query_tokens)])


def _equals(token: str):
    return lambda x: x == F.lit(token)


def token_score(count: Column, length: Column, n_t: Column, n_rows: Column, avgdl: Column) -> Column:
    """What a token adds to a row's BM25 score: ``count`` times in ``length`` tokens, held by ``n_t`` of ``n_rows`` rows."""
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * length.cast("double") / avgdl)
    n_t = n_t.cast("double")
    idf = F.log(F.lit(1.0) + (n_rows.cast("double") - n_t + F.lit(0.5)) / (n_t + F.lit(0.5)))
    return idf * count * F.lit(K1 + 1) / (count + norm)


def bm25(query_tokens: list[str], stats: Column) -> Column:
    """BM25 of a row against the query tokens, given the corpus statistics struct ``stats``."""
    score = F.lit(0.0)
    for i, t in enumerate(query_tokens):
        count = F.size(F.filter("tokens", _equals(t))).cast("double")
        score = score + token_score(count, F.size("tokens"), stats[f"n_{i}"], stats["n_rows"], stats["avgdl"])
    return F.round(score, SCORE_DECIMALS)


def scored_hits(day_rows: DataFrame, query_tokens: list[str], statistics: DataFrame | None = None) -> DataFrame:
    """Hits with ``score``; statistics are the day's stored ones, or counted over all of its rows.

    The statistics are one row, read through a scalar subquery: Spark runs
    it once and uses the values as constants, with no join.
    """
    counted = corpus_stats(day_rows, query_tokens) if statistics is None else stored_stats(statistics, query_tokens)
    stats = counted.select(F.struct("*").alias("s")).scalar()
    with_stats = hits(day_rows, query_tokens).withColumn("_stats", stats)
    return with_stats.withColumn("score", bm25(query_tokens, F.col("_stats"))).drop("_stats")


def ranked(scored: DataFrame) -> DataFrame:
    """All hits with consecutive 1-based positions: score descending, then user and SKU ids."""
    return ORD.positions(scored, rank_order(scored.columns))


def check_page(page_no: int, page_size: int) -> None:
    if not isinstance(page_no, int) or not isinstance(page_size, int) or page_no < 1 or page_size < 1:
        raise ValueError(f"page_no and page_size must be at least 1, got {page_no!r}, {page_size!r}")


def page(scored: DataFrame, page_no: int, page_size: int) -> DataFrame:
    """One 1-based page of ranked hits, with positions (a bounded top-k, not a full sort)."""
    check_page(page_no, page_size)
    skip = (page_no - 1) * page_size
    order = rank_order(scored.columns)
    rows = scored.orderBy(*order).offset(skip).limit(page_size)
    w = Window.orderBy(*order)
    return rows.withColumn("position", (F.lit(skip) + F.row_number().over(w)).cast("int"))




def age_bands() -> list[tuple[str, Column]]:
    """Buyer age bands: under 20; 20 to 30 inclusive; over 30. A null age is in none."""
    age = F.col("user_age")
    return [("under_20", age < 20), ("20_to_30", (age >= 20) & (age <= 30)), ("over_30", age > 30)]


SHARE_COUNTS = ("total", "n_m", "n_f", "n_under_20", "n_20_to_30", "n_over_30")


def share_count_columns() -> list[Column]:
    """Aggregates for ``SHARE_COUNTS``: rows, and rows per gender and age band."""
    return [F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("user_gender") == "M").alias("n_m"),
            F.count_if(F.col("user_gender") == "F").alias("n_f"),
            *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"n_{name}") for name, cond in age_bands()]]


def share_counts(found: DataFrame) -> DataFrame:
    """One row: total hits and hit counts per gender and age band (a global aggregate, never empty)."""
    return found.agg(*share_count_columns())


def share_columns() -> list[Column]:
    """The total and the percentages of ``SHARE_COUNTS``."""
    t = F.col("total")
    return [t, N.percent("n_m", t).alias("share_m"), N.percent("n_f", t).alias("share_f"),
            N.percent("n_under_20", t).alias("share_under_20"),
            N.percent("n_20_to_30", t).alias("share_20_30"),
            N.percent("n_over_30", t).alias("share_over_30")]


def shares(counts: DataFrame) -> DataFrame:
    """Percentages of the counts row: ``share_m, share_f, share_under_20, share_20_30, share_over_30``."""
    return counts.select(*share_columns())


def gender_share(found: DataFrame) -> DataFrame:
    s = shares(share_counts(found))
    rows = F.array(F.struct(F.lit(1).alias("position"), F.lit("M").alias("option"), F.col("share_m").alias("share")),
                   F.struct(F.lit(2).alias("position"), F.lit("F").alias("option"), F.col("share_f").alias("share")))
    return s.select(F.inline(rows))


def age_band_share(found: DataFrame) -> DataFrame:
    s = shares(share_counts(found))
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("band"),
                              F.col(col).alias("share"))
                     for i, (name, col) in enumerate([("under_20", "share_under_20"),
                                                      ("20_to_30", "share_20_30"),
                                                      ("over_30", "share_over_30")])])
    return s.select(F.inline(rows))


def _plain_decimal(d: Column) -> Column:
    """A decimal as plain text without trailing fraction zeros (``441.990`` -> ``441.99``)."""
    s = d.cast("string")
    return F.when(F.instr(s, ".") > 0,
                  F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")).otherwise(s)


FACET_VALUES = {
    "user_age": lambda: N.whole_number("user_age", "int"),
    "sku_price": lambda: N.decimal_value("sku_price"),
    "order_amount": lambda: N.decimal_value("order_amount"),
    "order_count": lambda: N.whole_number("order_count", "bigint"),
}


def facet(found_raw: DataFrame, field: str, n: int) -> DataFrame:
    """The ``n`` most frequent values of ``field`` among hits (typed as exported), ties by value."""
    if field not in SALE_COLUMNS:
        raise ValueError(f"unknown field {field!r}")
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be at least 1, got {n!r}")
    value = FACET_VALUES.get(field, lambda: F.col(field))()
    counts = (found_raw.select(value.alias("v")).where(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("hits")))
    top = counts.orderBy(F.desc("hits"), F.asc("v")).limit(n)
    w = Window.orderBy(F.desc("hits"), F.asc("v"))
    text = _plain_decimal(F.col("v")) if field in ("sku_price", "order_amount") else F.col("v").cast("string")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), text.alias("value"), "hits")


def keyword_hit_counts(rows: DataFrame, keywords: Iterable[str], words: DataFrame) -> DataFrame:
    """Per keyword and day: hits, units and exact amount.

    Rows are summed by day and product name first, so the keywords are matched
    with each name once a day.
    """
    spark = rows.sparkSession
    asked = spark.createDataFrame([(k,) for k in dict.fromkeys(keywords) if k is not None], "keyword string")
    asked = with_tokens(asked, words, "keyword").select("keyword", F.array_distinct("tokens").alias("need"))
    names = with_tokens(rows.groupBy("dt", "sku_name").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("sku_num").alias("units"),
        F.sum(N.decimal_value("order_amount")).alias("amount")), words)
    # The keywords of one call, as an array.
    listed = asked.where(F.size("need") > 0).agg(F.collect_list(F.struct("keyword", "need"))).scalar()
    held = names.withColumn("asked", listed).select("*", F.explode(F.filter(
        "asked", lambda k: F.forall(k["need"], lambda t: F.array_contains("tokens", t)))).alias("k"))
    return held.groupBy("k.keyword", "dt").agg(
        F.sum("hits").alias("hits"), F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        N.cents(F.coalesce(F.sum("amount").cast(N.MONEY_TYPE), F.lit(0).cast(N.MONEY_TYPE))).alias("order_amount"))


def amount_by_category(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dt", "sku_category1_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("units"),
        N.money_sum("order_amount").alias("order_amount"),
        F.count_distinct("user_id").alias("buyers"))


def top_skus_by_amount(rows: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` SKUs with the highest exact sold amount."""
    per_sku = rows.groupBy("dt", "sku_id").agg(
        F.coalesce(F.sum(N.decimal_value("order_amount")), F.lit(0).cast(N.MONEY_TYPE)).alias("amount"),
        F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("units"),
        F.min("sku_name").alias("sku_name"))
    num = F.col("sku_id").try_cast("decimal(38,0)")
    w = Window.partitionBy("dt").orderBy(F.desc("amount"), num.isNull(), num, F.col("sku_id"))
    ranked = per_sku.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("dt", F.col("rank").cast("int"), "sku_id", "sku_name",
                         N.cents("amount").alias("order_amount"), "units")
