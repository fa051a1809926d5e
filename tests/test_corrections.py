"""Ranks over many rows, whole-text JSON checks, and days exported again."""

from pyspark.sql import functions as F

from marketpulse.functions import numbers as N
from marketpulse.functions.json_fields import is_json_object, parse_body
from marketpulse.operators.ordering import positions
from marketpulse.sources import sinks


def test_positions_are_consecutive_over_many_rows(spark):
    rows = spark.range(200_000).select("id", F.xxhash64("id").alias("score"), F.lit("x").alias("extra"))
    placed = positions(rows, [F.desc("score"), F.asc("id")])
    got = placed.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (200_000, 1, 200_000)


def test_text_around_a_json_object_is_rejected(spark):
    # Bodies made up for the test; the second to fifth and the last two are deliberately broken.
    bodies = ['{"a":1}', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1', ' {"a":1} ', '{"a":1,"a":2}', "{},4", "{},5]"]
    rows = spark.createDataFrame([(i, body) for i, body in enumerate(bodies)], "id int, body string")
    got = rows.select("id", is_json_object("body", parse_body("body")).alias("good")).orderBy("id").collect()
    assert [row.good for row in got] == [True, False, False, False, False, True, True, False, False]


def test_an_emptied_day_loses_its_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "2024-06-01"), (2, "2024-06-02")], "n int, dt string")
    for day in ("2024-06-01", "2024-06-02"):
        sinks.replace_partition(rows.where(F.col("dt") == day), path, "dt", day)
    sinks.replace_partition(rows.limit(0), path, "dt", "2024-06-01")
    assert [row.n for row in sinks.read_partitioned(spark, path, rows.schema, "dt").collect()] == [2]


def test_products_of_money_are_exact_or_null(spark):
    rows = spark.createDataFrame([("0.00499999", 1), ("12345678.12345678", 1_000), ("9" * 29, 100), ("2.5", 10 ** 15)], "price string, n long")
    got = rows.select(N.times(N.decimal_value("price"), F.col("n")).cast("string").alias("amount")).collect()
    assert [row.amount for row in got] == ["0.00499999", "12345678123.45678000", None, "2500000000000000.00000000"]
