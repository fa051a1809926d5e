"""Recommended SKUs: never bought ones, from the buyer's own group, and as good as best sellers.

The groups of buyers are made up for the tests.
"""

import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from marketpulse.operators.recommendations import recommend
from marketpulse.plans import buyers


def _by_buyer(rows):
    found = collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        found[row.user_id].append(row)
    return found


@pytest.mark.parametrize("groups,skus", [(2, 15), (10, 60)])
def test_buyers_get_what_their_group_buys(spark, groups, skus):
    pick = random.Random(groups)
    rows = [(f"{g}:{buyer}", f"{g}:{sku}") for g in range(groups) for buyer in range(30)
            for sku in pick.sample(range(skus), 5)]
    got = recommend(spark.createDataFrame(rows, "user_id string, sku_id string")).collect()
    assert len(got) == 10 * 30 * groups
    own = sum(row.user_id.split(":")[0] == row.sku_id.split(":")[0] for row in got)
    assert own >= 0.9 * len(got)


def test_few_skus_left_and_odd_rows(spark):
    rows = [("a", "1"), ("a", "2"), ("a", "2"), ("b", "1"), ("all", "1"), ("all", "2"), ("all", "3"), (None, "4"), ("b", None)]
    got = _by_buyer(recommend(spark.createDataFrame(rows, "user_id string, sku_id string")).collect())
    assert {user: {row.sku_id for row in found} for user, found in got.items()} == {"a": {"3"}, "b": {"2", "3"}}
    assert recommend(spark.createDataFrame([], "user_id string, sku_id string")).collect() == []


def test_later_purchases_are_found(spark, sf001):
    until = "2024-06-15"
    sales = spark.read.parquet(f"{sf001}/sale_detail_daycount.parquet").select("user_id", "sku_id", (F.col("dt") < until).alias("past"))
    had, later = collections.defaultdict(set), set()
    for user, sku, past in sales.collect():
        had[user].add(sku) if past else later.add((user, sku))
    popular = [sku for sku, _ in collections.Counter(sku for skus in had.values() for sku in skus).most_common()]
    new = {(user, sku) for user, sku in later if user in had and sku not in had[user]}
    expected = sum((user, sku) in new for user, skus in had.items()
                   for sku in itertools.islice((sku for sku in popular if sku not in skus), 10))
    got = _by_buyer(buyers.sku_recommendations_job(spark, sf001, until).collect())
    assert got.keys() == {user for user, skus in had.items() if len(skus) < len(popular)}
    for user, found in got.items():
        assert [row.rank for row in found] == list(range(1, min(10, len(popular) - len(had[user])) + 1))
        assert [row.score for row in found] == sorted((row.score for row in found), reverse=True)
        assert len({row.sku_id for row in found} - had[user]) == len(found)
    assert 2 * sum((row.user_id, row.sku_id) in new for found in got.values() for row in found) >= expected
