"""Sale search and sales reports over the warehouse sale table.

Plans read ``sale_detail_daycount`` (and ``search_words``, the custom
dictionary the tokenizer keeps whole) under ``folder``. ``day`` is a ``dt``
value; when left out, the latest ``dt`` is searched. The default keyword and
paging mirror the dashboard's first request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.functions import timefmt as TF
from marketpulse.operators import search as SR
from marketpulse.operators import search_log as SL
from marketpulse.operators.tokens import with_tokens
from marketpulse.plans import common as C
from marketpulse.sources import sinks as SK
from marketpulse.sources import tables as S

DEFAULT_KEYWORD = "black"
DEFAULT_KEYWORDS = ("black 手机", "red", "耳机", "Qubi charger", "PLAY", "")
DEFAULT_PAGE_SIZE = 10


def _day(spark: SparkSession, folder: str, day: str | None) -> str:
    if day is None:
        return C.latest_sale_day(C.sales(spark, folder))
    TF.parse_day(day)
    return day


def _day_rows(spark: SparkSession, folder: str, day: str, words: DataFrame) -> DataFrame:
    """The day's rows, typed and tokenized (the day filter reaches the scan)."""
    rows = C.sales(spark, folder).where(F.col("dt") == F.lit(day))
    return SR.export_rows(rows, words)


def _setup(spark, folder, day, keyword):
    words = C.dictionary(spark, folder)
    day = _day(spark, folder, day)
    return words, day, SR.keyword_tokens(words, keyword)


# DuckDB: the tokenizer. Han characters are wrapped in \x01 marks so that a
# run of letters and digits stops at them (RE2 has no class subtraction).
TOKENS_CTE_SQL = r"""
dict AS (
  SELECT coalesce(string_agg(regexp_escape(regexp_replace(w, '(\p{Han})', chr(1) || '\1' || chr(1), 'g')), '|'
                             ORDER BY length(w) DESC, w) || '|', '')
         || chr(1) || '\p{Han}' || chr(1) || '|[\p{L}\p{N}]+' AS pattern
  FROM (SELECT DISTINCT lower(trim(word)) AS w FROM search_words WHERE length(trim(word)) > 0)
)"""


def tokens_sql(expr: str) -> str:
    return (r"coalesce(list_transform(regexp_extract_all(regexp_replace(lower(" + expr
            + r"), '(\p{Han})', chr(1) || '\1' || chr(1), 'g'), (SELECT pattern FROM dict)), "
            r"lambda x: replace(x, chr(1), '')), [])")


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def sales_ctes_sql(keyword: str = DEFAULT_KEYWORD, day_sql: str = C.LATEST_SALE_DAY_SQL) -> str:
    """DuckDB: typed and tokenized day rows, keyword tokens, hits and BM25 scores."""
    return TOKENS_CTE_SQL + r""",
typed AS (
  SELECT user_id, sku_id, user_gender,
         CASE WHEN regexp_full_match(user_age, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(user_age) AS INTEGER) END AS user_age,
         user_level,
         CASE WHEN regexp_full_match(sku_price, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(CAST(trim(sku_price) AS DECIMAL(38,8)) AS DOUBLE) END AS sku_price,
         sku_name, sku_tm_id, sku_category1_id, sku_category2_id, sku_category3_id,
         sku_category1_name, sku_category2_name, sku_category3_name, spu_id, sku_num,
         CASE WHEN regexp_full_match(order_count, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(order_count) AS BIGINT) END AS order_count,
         CASE WHEN regexp_full_match(order_amount, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(CAST(trim(order_amount) AS DECIMAL(38,8)) AS DOUBLE) END AS order_amount,
         dt, """ + tokens_sql("sku_name") + r""" AS tokens
  FROM sale_detail_daycount
),
day_rows AS (SELECT * FROM typed WHERE dt = """ + day_sql + r"""),
query AS (SELECT list_distinct(""" + tokens_sql(_sql_text(keyword)) + r""") AS q),
query_tokens AS (SELECT unnest(q) AS t FROM query),
stats AS (
  SELECT count(*)::DOUBLE AS n_rows, avg(len(tokens))::DOUBLE AS avgdl FROM day_rows
),
token_stats AS (
  SELECT t, (SELECT count(*) FROM day_rows WHERE list_contains(tokens, t))::DOUBLE AS n_t FROM query_tokens
),
hits AS (
  SELECT d.* FROM day_rows d, query
  WHERE len(q) > 0 AND list_has_all(d.tokens, q)
),
scored AS (
  SELECT h.*, round((
    SELECT sum(ln(1 + (s.n_rows - ts.n_t + 0.5) / (ts.n_t + 0.5))
               * len(list_filter(h.tokens, lambda x: x = ts.t))::DOUBLE * 2.2
               / (len(list_filter(h.tokens, lambda x: x = ts.t))::DOUBLE + 1.2 * (0.25 + 0.75 * len(h.tokens) / s.avgdl)))
    FROM token_stats ts, stats s), 6) AS score
  FROM hits h
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, user_id, sku_id, sku_num NULLS FIRST,
      order_amount NULLS FIRST, user_age NULLS FIRST, user_gender NULLS FIRST, sku_price NULLS FIRST)
    AS INTEGER) AS position FROM scored
)"""


def tokenize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Search tokens of every catalog product name."""
    return with_tokens(C.catalog(spark, folder).select("sku_id", "sku_name"), C.dictionary(spark, folder)).drop("sku_name")


TOKENIZE_NAMES_SQL = "WITH" + TOKENS_CTE_SQL + """
SELECT sku_id, """ + tokens_sql("sku_name") + """ AS tokens FROM sku_catalog
"""


def keyword_match(spark: SparkSession, folder: str, day: str | None = None,
                  keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """The day's sale rows whose product name holds every keyword token."""
    words, day, q = _setup(spark, folder, day, keyword)
    return SR.hits(_day_rows(spark, folder, day, words), q).select(
        "user_id", "sku_id", "sku_name", "user_gender", "sku_num")


KEYWORD_MATCH_SQL = "WITH" + sales_ctes_sql() + """
SELECT user_id, sku_id, sku_name, user_gender, sku_num FROM hits
"""


def search_rank(spark: SparkSession, folder: str, day: str | None = None,
                keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """All of the day's keyword hits ranked by BM25 relevance."""
    words, day, q = _setup(spark, folder, day, keyword)
    scored = SR.scored_hits(_day_rows(spark, folder, day, words), q)
    return SR.ranked(scored).select("position", "score", "user_id", "sku_id", "sku_name")


SEARCH_RANK_SQL = "WITH" + sales_ctes_sql() + """
SELECT position, score, user_id, sku_id, sku_name FROM ranked
"""


def search_page(spark: SparkSession, folder: str, day: str | None = None, keyword: str = DEFAULT_KEYWORD,
                page_no: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One 1-based page of the day's ranked keyword hits."""
    SR.check_page(page_no, page_size)
    words, day, q = _setup(spark, folder, day, keyword)
    scored = SR.scored_hits(_day_rows(spark, folder, day, words), q)
    return SR.page(scored, page_no, page_size).select("position", "score", "user_id", "sku_id", "sku_name")


SEARCH_PAGE_SQL = "WITH" + sales_ctes_sql() + f"""
SELECT position, score, user_id, sku_id, sku_name FROM ranked WHERE position BETWEEN 1 AND {DEFAULT_PAGE_SIZE}
"""


def search_total(spark: SparkSession, folder: str, day: str | None = None,
                 keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """The day's keyword hit count, regardless of paging."""
    words, day, q = _setup(spark, folder, day, keyword)
    return SR.hits(_day_rows(spark, folder, day, words), q).agg(F.count(F.lit(1)).alias("total"))


SEARCH_TOTAL_SQL = "WITH" + sales_ctes_sql() + """
SELECT count(*) AS total FROM hits
"""


def search_facet(spark: SparkSession, folder: str, day: str | None = None, keyword: str = DEFAULT_KEYWORD,
                 field: str = "user_age", n: int = 100) -> DataFrame:
    """The most frequent values of a field among the day's keyword hits."""
    words = C.dictionary(spark, folder)
    day = _day(spark, folder, day)
    q = SR.keyword_tokens(words, keyword)
    raw = C.sales(spark, folder).where(F.col("dt") == F.lit(day))
    found = SR.hits(SR.with_tokens(raw, words), q)
    return SR.facet(found, field, n)


SEARCH_FACET_SQL = "WITH" + sales_ctes_sql() + r""",
counts AS (SELECT user_age AS v, count(*) AS hits FROM hits WHERE user_age IS NOT NULL GROUP BY v)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, v) AS INTEGER) AS rank, CAST(v AS VARCHAR) AS value, hits
FROM counts ORDER BY hits DESC, v LIMIT 100
"""


def gender_share(spark: SparkSession, folder: str, day: str | None = None,
                 keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Shares of the day's keyword hits by buyer gender (M, then F)."""
    words, day, q = _setup(spark, folder, day, keyword)
    return SR.gender_share(SR.hits(_day_rows(spark, folder, day, words), q))


_SHARE = "CASE WHEN t = 0 THEN 0.0 ELSE floor(1000.0 * {n} / t + 0.5) / 10.0 END"

GENDER_SHARE_SQL = "WITH" + sales_ctes_sql() + """,
c AS (SELECT count(*) AS t, count_if(user_gender = 'M') AS m, count_if(user_gender = 'F') AS f FROM hits)
SELECT 1 AS position, 'M' AS option, """ + _SHARE.format(n="m") + """ AS share FROM c
UNION ALL
SELECT 2, 'F', """ + _SHARE.format(n="f") + """ FROM c
"""


def age_band_share(spark: SparkSession, folder: str, day: str | None = None,
                   keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Shares of the day's keyword hits in three buyer age bands."""
    words, day, q = _setup(spark, folder, day, keyword)
    return SR.age_band_share(SR.hits(_day_rows(spark, folder, day, words), q))


AGE_BAND_SHARE_SQL = "WITH" + sales_ctes_sql() + """,
c AS (SELECT count(*) AS t, count_if(user_age < 20) AS a, count_if(user_age BETWEEN 20 AND 30) AS b,
             count_if(user_age > 30) AS o FROM hits)
SELECT 1 AS position, 'under_20' AS band, """ + _SHARE.format(n="a") + """ AS share FROM c
UNION ALL SELECT 2, '20_to_30', """ + _SHARE.format(n="b") + """ FROM c
UNION ALL SELECT 3, 'over_30', """ + _SHARE.format(n="o") + """ FROM c
"""


def sale_search(spark: SparkSession, folder: str, day: str | None = None, keyword: str = DEFAULT_KEYWORD,
                page_no: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Hit total, gender and age-band shares and one ranked page, as flat rows.

    Totals repeat on each page row; an empty page gives one row with null hit
    columns. ``search_response_json`` turns the result into the dashboard's
    JSON document.
    """
    SR.check_page(page_no, page_size)
    words, day, q = _setup(spark, folder, day, keyword)
    return _search_response_rows(_day_rows(spark, folder, day, words), q, page_no, page_size)


def _search_response_rows(day_rows: DataFrame, q: list[str], page_no: int, page_size: int,
                          statistics: DataFrame | None = None) -> DataFrame:
    summary = SR.shares(SR.share_counts(SR.hits(day_rows, q)))
    page = SR.page(SR.scored_hits(day_rows, q, statistics), page_no, page_size).select(
        "position", "score", "user_id", "sku_id", "user_gender", "user_age", "sku_name", "sku_price",
        "sku_num", "order_amount")
    # The page holds at most page_size rows: gathered into one array (a scalar
    # subquery), it is laid out beside the one-row summary without a join.
    rows = page.agg(F.sort_array(F.collect_list(F.struct(*page.columns))).alias("rows")).scalar()
    return summary.select(
        "total", "share_m", "share_f", "share_under_20", "share_20_30", "share_over_30",
        F.inline_outer(rows))


SALE_SEARCH_SQL = "WITH" + sales_ctes_sql() + """,
c AS (SELECT count(*) AS t, count_if(user_gender = 'M') AS m, count_if(user_gender = 'F') AS f,
             count_if(user_age < 20) AS a, count_if(user_age BETWEEN 20 AND 30) AS b,
             count_if(user_age > 30) AS o FROM hits),
summary AS (
  SELECT t AS total, """ + ", ".join(_SHARE.format(n=n) + f" AS {a}" for n, a in
                                     [("m", "share_m"), ("f", "share_f"), ("a", "share_under_20"),
                                      ("b", "share_20_30"), ("o", "share_over_30")]) + f"""
  FROM c
),
page AS (SELECT * FROM ranked WHERE position BETWEEN 1 AND {DEFAULT_PAGE_SIZE})
SELECT total, share_m, share_f, share_under_20, share_20_30, share_over_30,
       position, score, user_id, sku_id, user_gender, user_age, sku_name, sku_price, sku_num, order_amount
FROM summary LEFT JOIN page ON true
"""


def search_response_json(result: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """The dashboard's search document from ``sale_search`` rows: one row, column ``payload``.

    ``{total, stat: [gender group, age group], detail: [rows in rank order]}``;
    each group is ``{title, options: [{name, value}]}``.
    """
    labels = {"gender": "gender share", "age": "age share", "M": "male", "F": "female",
              "under_20": "under 20", "20_to_30": "20 to 30", "over_30": "over 30", **(labels or {})}

    def option(name, col):
        return F.struct(F.lit(labels[name]).alias("name"), F.col(col).alias("value"))

    detail = F.struct("position", "score", "user_id", "sku_id", "user_gender", "user_age", "sku_name",
                      "sku_price", "sku_num", "order_amount")
    doc = result.groupBy("total", "share_m", "share_f", "share_under_20", "share_20_30", "share_over_30").agg(
        F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), detail))).alias("detail"))
    stat = F.array(
        F.struct(F.lit(labels["gender"]).alias("title"),
                 F.array(option("M", "share_m"), option("F", "share_f")).alias("options")),
        F.struct(F.lit(labels["age"]).alias("title"),
                 F.array(option("under_20", "share_under_20"), option("20_to_30", "share_20_30"),
                         option("over_30", "share_over_30")).alias("options")))
    return doc.select(F.to_json(F.struct("total", stat.alias("stat"), "detail")).alias("payload"))


def sale_search_payload(spark: SparkSession, folder: str, day: str | None = None, keyword: str = DEFAULT_KEYWORD,
                        page_no: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """The search response as the dashboard's JSON document (one row, column ``payload``)."""
    return search_response_json(sale_search(spark, folder, day, keyword, page_no, page_size))


def keyword_hit_counts(spark: SparkSession, folder: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Hits, units and amount of each keyword on every day, as one batch of searches."""
    return SR.keyword_hit_counts(C.sales(spark, folder), keywords, C.dictionary(spark, folder))


def keyword_hit_counts_sql(keywords=DEFAULT_KEYWORDS) -> str:
    values = ", ".join(f"({_sql_text(k)})" for k in dict.fromkeys(keywords))
    return "WITH" + TOKENS_CTE_SQL + f""",
kw AS (SELECT k AS keyword, list_distinct({tokens_sql('k')}) AS q FROM (VALUES {values}) v(k)),
rows AS (SELECT dt, sku_num, order_amount, {tokens_sql('sku_name')} AS tokens FROM sale_detail_daycount)
SELECT kw.keyword, rows.dt, count(*) AS hits, coalesce(sum(sku_num), 0)::BIGINT AS units,
       CAST(round(coalesce(sum(CASE WHEN regexp_full_match(order_amount, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*')
                                    THEN CAST(trim(order_amount) AS DECIMAL(38,8)) END), 0), 2) AS DOUBLE) AS order_amount
FROM rows JOIN kw ON len(kw.q) > 0 AND list_has_all(rows.tokens, kw.q)
GROUP BY ALL
"""


KEYWORD_HIT_COUNTS_SQL = keyword_hit_counts_sql()


def sale_amount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, units, amount and buyers per day and top-level category."""
    return SR.amount_by_category(C.sales(spark, folder))


_AMOUNT = (r"CAST(round(coalesce(sum(CASE WHEN regexp_full_match(order_amount, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') "
           r"THEN CAST(trim(order_amount) AS DECIMAL(38,8)) END), 0), 2) AS DOUBLE)")

SALE_AMOUNT_BY_CATEGORY_SQL = f"""
SELECT dt, sku_category1_name, count(*) AS rows, coalesce(sum(sku_num), 0)::BIGINT AS units,
       {_AMOUNT} AS order_amount, count(DISTINCT user_id) AS buyers
FROM sale_detail_daycount GROUP BY ALL
"""


def top_skus_by_amount(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per day, the SKUs with the highest sold amount."""
    return SR.top_skus_by_amount(C.sales(spark, folder), n)


TOP_SKUS_BY_AMOUNT_SQL = r"""
WITH per_sku AS (
  SELECT dt, sku_id, min(sku_name) AS sku_name, coalesce(sum(sku_num), 0)::BIGINT AS units,
         coalesce(sum(CASE WHEN regexp_full_match(order_amount, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
                           THEN CAST(trim(order_amount) AS DECIMAL(38,8)) END), 0) AS amount
  FROM sale_detail_daycount GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY amount DESC,
                                TRY_CAST(sku_id AS DECIMAL(38,0)) IS NULL, TRY_CAST(sku_id AS DECIMAL(38,0)), sku_id) AS rank
  FROM per_sku
)
SELECT dt, CAST(rank AS INTEGER) AS rank, sku_id, sku_name, CAST(round(amount, 2) AS DOUBLE) AS order_amount, units
FROM ranked WHERE rank <= 10
"""


EXPORT_COLUMNS = list(SR.SALE_COLUMNS) + ["tokens"]


def export_day(spark: SparkSession, folder: str, day: str, target: str) -> DataFrame:
    """Publish one day of sales: typed, tokenized, replacing only that day in ``target``.

    ``day`` is required (``yyyy-MM-dd``); it is bound as a literal, so only the
    day's rows are read. Only the ``dt=day`` partition is overwritten. Returns
    the day as stored.
    """
    if day is None:
        raise ValueError("a day (yyyy-MM-dd) is required to export sales")
    TF.parse_day(day)
    words = C.dictionary(spark, folder)
    rows = SR.export_rows(C.sales(spark, folder).where(F.col("dt") == F.lit(day)), words)
    SK.replace_partition(rows, target, "dt", day)
    published = exported_day_rows(spark, target, day)
    SK.replace_partition(SR.word_statistics(published), words_path(target), "dt", day)
    return SK.read_partitioned(spark, target, export_schema(), "dt").where(F.col("dt") == F.lit(day)) \
        .select(*EXPORT_COLUMNS)


def sale_export_job(spark: SparkSession, folder: str, day: str | None = None,
                    target: str | None = None) -> DataFrame:
    """Scheduled export: ``export_day`` for ``day``, or for the latest ``dt`` when the
    schedule passes none, into ``target`` (a new folder under the work area when not given)."""
    if day is None:
        day = C.latest_sale_day(C.sales(spark, folder))
    return export_day(spark, folder, day, target or SK.job_folder(spark, "sale-search-table"))


def sale_export_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the whole searchable sale table: every day typed and tokenized, one partition per day."""
    words = C.dictionary(spark, folder)
    rows = SR.export_rows(C.sales(spark, folder), words)
    target = target or SK.job_folder(spark, "sale-search-table")
    SK.replace_table(rows, target, "dt")
    published = SK.read_partitioned(spark, target, export_schema(), "dt").select(*EXPORT_COLUMNS)
    SK.replace_table(SR.word_statistics(published), words_path(target), "dt")
    return published


def words_path(table: str) -> str:
    """Where a searchable table's word statistics lie: in a folder of it that readers of the rows pass over."""
    return f"{table}/_words"


WORDS_SCHEMA = "token string, rows bigint, length bigint, dt string"


def exported_statistics(spark: SparkSession, table: str, day: str) -> DataFrame:
    """The word statistics of one day, as the export stored them."""
    return SK.read_if_present(spark, words_path(table), WORDS_SCHEMA).where(F.col("dt") == F.lit(day))


def export_schema() -> T.StructType:
    types = {"user_age": T.IntegerType(), "sku_price": T.DoubleType(), "order_amount": T.DoubleType(),
             "order_count": T.LongType(), "sku_num": T.LongType()}
    fields = [T.StructField(c, types.get(c, T.StringType())) for c in SR.SALE_COLUMNS if c != "dt"]
    fields.append(T.StructField("tokens", T.ArrayType(T.StringType())))
    fields.append(T.StructField("dt", T.StringType()))
    return T.StructType(fields)


SALE_EXPORT_JOB_SQL = "WITH" + sales_ctes_sql() + """
SELECT * FROM day_rows
"""

SALE_EXPORT_BACKFILL_SQL = "WITH" + sales_ctes_sql() + """
SELECT * FROM typed
"""


def exported_day_rows(spark: SparkSession, table: str, day: str) -> DataFrame:
    """One day of the exported search table: the ``dt`` folder alone is read, tokens come stored."""
    TF.parse_day(day)
    return SK.read_partitioned(spark, table, export_schema(), "dt").where(F.col("dt") == F.lit(day))


def search_exported(spark: SparkSession, table: str, words: DataFrame, day: str, keyword: str,
                    page_no: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """``sale_search`` served from the exported table (see ``export_day`` / ``sale_export_backfill``).

    This is the serving path: a request reads one day's folder and its stored
    tokens and word statistics, so its cost follows the hits on that day.
    """
    SR.check_page(page_no, page_size)
    q = SR.keyword_tokens(words, keyword)
    return _search_response_rows(exported_day_rows(spark, table, day), q, page_no, page_size, exported_statistics(spark, table, day))


def rank_exported(spark: SparkSession, table: str, words: DataFrame, day: str, keyword: str) -> DataFrame:
    """``search_rank`` served from the exported table."""
    q = SR.keyword_tokens(words, keyword)
    scored = SR.scored_hits(exported_day_rows(spark, table, day), q, exported_statistics(spark, table, day))
    return SR.ranked(scored).select("position", "score", "user_id", "sku_id", "sku_name")


def _searches(spark: SparkSession, folder: str) -> DataFrame:
    return SL.asked(S.read_search_log(spark, S.table_path(folder, "search_log")), C.dictionary(spark, folder))


def search_requests_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the sale table for search, then answer every logged search from it: total, shares and page.

    Requests with an unusable page number or size go to ``out/rejected_requests``.
    """
    out = out or SK.job_folder(spark, "search-requests")
    published = sale_export_backfill(spark, folder, f"{out}/sales")
    requests = _searches(spark, folder)
    (requests.where(~F.col("usable")).select("search_id", "dt", "keyword", "page_no", "page_size")
     .write.mode("overwrite").parquet(f"{out}/rejected_requests"))
    return SL.answers(requests.where("usable"), published)


def sku_search_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and SKU, the logged searches that rank it on their first page."""
    rows = SR.export_rows(C.sales(spark, folder), C.dictionary(spark, folder))
    return SL.impressions(_searches(spark, folder).where("usable"), rows)


def searches_without_hits(spark: SparkSession, folder: str) -> DataFrame:
    """What users search in vain, per day and keyword, with the words that no product sold that day has."""
    searches = S.read_search_log(spark, S.table_path(folder, "search_log"))
    return SL.searches_without_hits(searches, C.sales(spark, folder), C.dictionary(spark, folder))


SEARCHES_WITHOUT_HITS_SQL = "WITH" + TOKENS_CTE_SQL + """,
names AS (SELECT dt, """ + tokens_sql("sku_name") + """ AS tokens
          FROM (SELECT DISTINCT dt, sku_name FROM sale_detail_daycount)),
known AS (SELECT dt, flatten(list(tokens)) AS tokens FROM names GROUP BY dt),
searches AS (SELECT DISTINCT search_id, dt, trim(lower(keyword)) AS keyword FROM search_log),
counted AS (SELECT dt, keyword, count(*) AS searches FROM searches GROUP BY ALL),
asked AS (SELECT *, """ + tokens_sql("keyword") + """ AS tokens FROM counted)
SELECT dt, keyword, searches,
       list_filter(a.tokens, lambda x, i: list_position(a.tokens, x) = i AND NOT list_contains(k.tokens, x)) AS unknown_tokens
FROM asked a JOIN known k USING (dt)
WHERE len(a.tokens) > 0
  AND NOT EXISTS (SELECT 1 FROM names n WHERE n.dt = a.dt AND list_has_all(n.tokens, a.tokens))
"""


# Every logged search over its own day's rows. Han and custom words as in TOKENS_CTE_SQL.
_REQUEST_CTES_SQL = "WITH" + sales_ctes_sql().split("day_rows AS")[0] + """
requests AS (
  SELECT *, list_sort(list_distinct(""" + tokens_sql("keyword") + """)) AS q
  FROM (SELECT DISTINCT search_id, dt, keyword, page_no, page_size FROM search_log WHERE page_no >= 1 AND page_size >= 1)
),
days AS (SELECT dt, count(*)::DOUBLE AS n_rows, avg(len(tokens))::DOUBLE AS avgdl FROM typed GROUP BY dt),
queries AS (SELECT DISTINCT dt, q FROM requests WHERE len(q) > 0),
terms AS (SELECT dt, t, count(*)::DOUBLE AS n_t FROM (SELECT dt, unnest(list_distinct(tokens)) AS t FROM typed) GROUP BY ALL),
names AS (SELECT DISTINCT dt, tokens FROM typed),
scores AS (
  SELECT h.dt, h.q, h.tokens, round(sum(
      ln(1 + (n_rows - n_t + 0.5) / (n_t + 0.5)) * len(list_filter(h.tokens, lambda x: x = h.t))::DOUBLE * 2.2
      / (len(list_filter(h.tokens, lambda x: x = h.t))::DOUBLE + 1.2 * (0.25 + 0.75 * len(h.tokens) / avgdl))), 6) AS score
  FROM (SELECT dt, q, tokens, unnest(q) AS t FROM queries JOIN names USING (dt) WHERE list_has_all(tokens, q)) h
  JOIN terms USING (dt, t) JOIN days USING (dt) GROUP BY ALL
),
ranked AS (
  SELECT q, s.*, row_number() OVER (PARTITION BY dt, q ORDER BY score DESC, user_id, sku_id) AS position
  FROM scores JOIN typed s USING (dt, tokens)
)"""

SEARCH_REQUESTS_JOB_SQL = _REQUEST_CTES_SQL + """,
c AS (SELECT dt, q, count(*) AS t, count_if(user_gender = 'M') AS m, count_if(user_gender = 'F') AS f,
             count_if(user_age < 20) AS a, count_if(user_age BETWEEN 20 AND 30) AS b, count_if(user_age > 30) AS o
      FROM ranked GROUP BY ALL),
listed AS (SELECT search_id, list(sku_id ORDER BY position) AS sku_ids FROM requests JOIN ranked USING (dt, q)
           WHERE position > (page_no - 1) * page_size AND position <= page_no * page_size GROUP BY ALL)
SELECT search_id, dt, keyword, coalesce(t, 0) AS total, """ + ", ".join(
    "coalesce(" + _SHARE.format(n=n) + f", 0.0) AS {a}" for n, a in [
        ("m", "share_m"), ("f", "share_f"), ("a", "share_under_20"), ("b", "share_20_30"), ("o", "share_over_30")]) + """,
       coalesce(sku_ids, []) AS sku_ids
FROM requests LEFT JOIN c USING (dt, q) LEFT JOIN listed USING (search_id)
"""

SKU_SEARCH_IMPRESSIONS_SQL = _REQUEST_CTES_SQL + """
SELECT dt, sku_id, count(DISTINCT search_id) AS searches
FROM requests JOIN ranked USING (dt, q) WHERE position <= page_size GROUP BY ALL
"""
