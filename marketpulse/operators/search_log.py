"""Many searches answered at once: totals, buyer shares and result pages of a log of requests.

Relevance depends on a row's day and tokens only. Searches therefore meet the
day's distinct token lists, each with its number of rows, and only rows that
can stand on a requested page are looked up one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.operators import search as SR
from marketpulse.operators.tokens import with_tokens
from marketpulse.session import shared_folder

LONGEST_RANK = (1 << 31) - 1


def asked(searches: DataFrame, words: DataFrame) -> DataFrame:
    """Each logged search once, with ``query`` (distinct keyword tokens) and ``usable`` (page and size are at least 1)."""
    usable = F.coalesce((F.col("page_no") >= 1) & (F.col("page_size") >= 1), F.lit(False))
    return with_tokens(searches.dropDuplicates(["search_id"]), words, "keyword").select(
        "search_id", "dt", "keyword", "page_no", "page_size", usable.alias("usable"),
        F.array_distinct("tokens").alias("query"))


def rarest_first(queries: DataFrame, spread: DataFrame) -> DataFrame:
    """For distinct ``dt, query`` whose tokens all occur that day: ``token``, the rarest, and ``terms``, all with their ``n_t``.

    ``spread`` counts the rows of each ``dt, token``. A search that is joined on its rarest
    token meets few names, however common its other words are.
    """
    known = queries.select("dt", "query", F.posexplode("query").alias("place", "token")).join(spread, ["dt", "token"])
    terms = known.groupBy("dt", "query").agg(
        F.min_by("token", F.struct("n_t", "place")).alias("token"),
        F.sort_array(F.collect_list(F.struct("place", "token", "n_t"))).alias("terms"))
    return terms.where(F.size("terms") == F.size("query"))


def has_all(tokens: str, query: str) -> Column:
    return F.forall(query, lambda token: F.array_contains(tokens, token))


def matches(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """For distinct ``dt, query``: the day's token lists that have all its tokens, with score and row counts.

    ``rows`` are exported sale rows. ``before`` counts the hits with a higher score.
    The result is written, as totals, shares and pages all start from it.
    """
    shared_folder(rows.sparkSession)
    lists = rows.groupBy("dt", "tokens").agg(*SR.share_count_columns()).checkpoint()
    days = lists.groupBy("dt").agg(F.sum("total").alias("n_rows"),
                                   (F.sum(F.size("tokens") * F.col("total")) / F.sum("total")).alias("avgdl"))
    held = lists.select("dt", "tokens", "total", F.explode(F.array_distinct("tokens")).alias("token"))
    terms = rarest_first(queries, held.groupBy("dt", "token").agg(F.sum("total").alias("n_t")))
    found = terms.join(held.drop("total"), ["dt", "token"]).where(has_all("tokens", "query")).join(days, "dt")

    def part(term: Column) -> Column:
        count = F.size(F.filter("tokens", lambda t: t == term["token"])).cast("double")
        return SR.token_score(count, F.size("tokens"), term["n_t"], F.col("n_rows"), F.col("avgdl"))

    score = F.aggregate("terms", F.lit(0.0), lambda total, term: total + part(term))
    hits = (found.select("dt", "query", "tokens", F.round(score, SR.SCORE_DECIMALS).alias("score"))
            .join(lists, ["dt", "tokens"]))
    level = hits.groupBy("dt", "query", "score").agg(F.sum("total").alias("level"))
    higher = Window.partitionBy("dt", "query").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    level = level.withColumn("before", F.coalesce(F.sum("level").over(higher), F.lit(0)))
    return hits.join(level, ["dt", "query", "score"]).checkpoint()


def pages(wanted: DataFrame, found: DataFrame, rows: DataFrame) -> DataFrame:
    """``sku_ids`` in rank order for distinct ``dt, query, page_no, page_size``; empty pages have no row.

    A page's rows are among the first of each token list, so no more than that
    are ranked or joined, however many rows a product has.
    """
    # As decimals, page numbers of any size can be multiplied.
    size = F.col("page_size").cast("decimal(19,0)")
    wanted = wanted.withColumn("last", F.col("page_no") * size).withColumn("first", F.col("last") - size)
    at = wanted.join(found.select("dt", "query", "tokens", "before", "level"), ["dt", "query"]).where(
        (F.col("before") < F.col("last")) & (F.col("before") + F.col("level") > F.col("first")))
    at = at.withColumn("reach", F.least(F.col("last") - F.col("before"), F.col("level")).cast("bigint"))
    deepest = at.agg(F.max("reach")).first()[0] or 0
    order = SR.rank_order()[1:]  # without the score, which a token list shares
    placed = rows.select("dt", "tokens", "user_id", "sku_id", *SR.TIEBREAK).withColumn(
        "place", F.row_number().over(Window.partitionBy("dt", "tokens").orderBy(*order)))
    placed = placed.where(F.col("place") <= min(deepest, LONGEST_RANK))
    page = ["dt", "query", "page_no", "page_size"]
    near = at.join(placed, ["dt", "tokens"]).where(F.col("place") <= F.col("reach"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*page, "before").orderBy(*order))
    on_page = near.withColumn("rank", rank).where((F.col("rank") > F.col("first")) & (F.col("rank") <= F.col("last")))
    return on_page.groupBy(*page).agg(
        F.sort_array(F.collect_list(F.struct("rank", "sku_id")))["sku_id"].alias("sku_ids"))


def answers(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Total, buyer shares and page of every usable request; a search that finds nothing has zeros and no page."""
    found = matches(requests.select("dt", "query").distinct(), rows)
    sums = found.groupBy("dt", "query").agg(*[F.sum(c).alias(c) for c in SR.SHARE_COUNTS])
    with_shares = sums.select("dt", "query", *SR.share_columns())
    listed = pages(requests.select("dt", "query", "page_no", "page_size").distinct(), found, rows)
    out = requests.join(with_shares, ["dt", "query"], "left").join(listed, ["dt", "query", "page_no", "page_size"], "left")
    shares = ["share_m", "share_f", "share_under_20", "share_20_30", "share_over_30"]
    return out.select("search_id", "dt", "keyword", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                      *[F.coalesce(c, F.lit(0.0)).alias(c) for c in shares],
                      F.coalesce("sku_ids", F.array().cast("array<string>")).alias("sku_ids"))


def impressions(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Per day and SKU, the searches that have it on their first page."""
    searches = (requests.groupBy("dt", "query", "page_size").agg(F.count("*").alias("searches"))
                .withColumn("page_no", F.lit(1).cast("bigint")))
    found = matches(searches.select("dt", "query").distinct(), rows)
    listed = pages(searches.drop("searches"), found, rows)
    shown = listed.select("dt", "query", "page_size", F.explode(F.array_distinct("sku_ids")).alias("sku_id"))
    return (shown.join(searches, ["dt", "query", "page_size"]).groupBy("dt", "sku_id")
            .agg(F.sum("searches").alias("searches")))


def searches_without_hits(searches: DataFrame, rows: DataFrame, words: DataFrame) -> DataFrame:
    """Per day and keyword, searches that no product sold that day answers, and the words none of them has.

    A keyword and the day's distinct product names meet on its rarest word; a name
    that has all of a keyword's tokens is a hit.
    """
    counted = (searches.dropDuplicates(["search_id"]).groupBy("dt", F.trim(F.lower("keyword")).alias("keyword"))
               .agg(F.count("*").alias("searches")))
    wanted = with_tokens(counted, words, "keyword").select("dt", "keyword", "searches", F.array_distinct("tokens").alias("query")).where(
        F.size("query") > 0)
    names = with_tokens(rows.select("dt", "sku_name").distinct(), words)
    sold = names.select("dt", "tokens", F.explode(F.array_distinct("tokens")).alias("token"))
    spread = sold.groupBy("dt", "token").agg(F.count("*").alias("n_t"))
    found = (rarest_first(wanted.select("dt", "query").distinct(), spread).join(sold, ["dt", "token"])
             .where(has_all("tokens", "query")).select("dt", "query").distinct())
    unknown = (wanted.select("dt", "keyword", F.posexplode("query").alias("place", "token")).join(spread, ["dt", "token"], "left_anti")
               .groupBy("dt", "keyword").agg(F.sort_array(F.collect_list(F.struct("place", "token"))).alias("unknown")))
    in_vain = wanted.join(names, "dt", "left_semi").join(found, ["dt", "query"], "left_anti")
    return in_vain.join(unknown, ["dt", "keyword"], "left").select(
        "dt", "keyword", "searches", F.coalesce("unknown.token", F.array().cast("array<string>")).alias("unknown_tokens"))
