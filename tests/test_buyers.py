"""Groups of linked accounts against plain union-find, and profiles. Sign-ins and orders are made up for the tests."""

import collections
import datetime

import pytest
from pyspark.sql import functions as F

from marketpulse.operators import buyers as B
from marketpulse.operators import changelog as CL
from marketpulse.operators import orders as O
from marketpulse.operators import purchases as P
from marketpulse.sources import tables as S


def groups(rows):
    """Members of each group, found one link at a time."""
    above = {}

    def top(x):
        while above[x] != x:
            x = above[x]
        return x

    for user, mid in rows:
        if user is None:
            continue
        account = ("account", user)
        above.setdefault(account, account)
        if mid:
            device = ("device", mid)
            above.setdefault(device, device)
            first, last = sorted((top(account), top(device)))
            above[last] = first
    sizes = collections.Counter((top(x), x[0]) for x in above)
    return {(*x, top(x)[1], sizes[top(x), "account"], sizes[top(x), "device"]) for x in above}


CASES = {
    "chain": [(str(i), f"m{i + step}") for i in range(60) for step in (0, 1)],
    "busy device": [(str(i), "shared") for i in range(200)],
    "odd names": [("88", "1000"), ("1000", "1000"), ("", "x"), ("a:b", "c:d"), ("a", "c"), ("é", ":"), ("z", ":")],
    "nothing linked": [("1", None), ("1", ""), ("2", None), (None, "m"), (None, None), ("3", "m"), ("3", "m")],
    "empty": [],
}


@pytest.mark.parametrize("case", CASES)
def test_account_groups(spark, case):
    rows = CASES[case]
    got = [tuple(row) for row in B.account_groups(spark.createDataFrame(rows, "user_id string, mid string")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == groups(rows)


def change_log(spark, changes):
    """Entries ``(entry_seq, table, operation, images)``; an image is a dict, a list of pairs or None."""
    at = datetime.datetime(2024, 1, 1)

    def row(operation, image):
        pairs = [*image.items()] if isinstance(image, dict) else image
        return (pairs, None) if operation == "DELETE" else ([("id", "before")], pairs)

    return spark.createDataFrame([
        (seq, "f", seq, at, "ROWDATA", "shop", table, operation, None if images is None else [row(operation, x) for x in images])
        for seq, table, operation, images in changes], S.CHANGE_ENTRIES_SCHEMA)


def order(number, user, amount="1.00", day=1):
    return {"id": number, "user_id": user, "total_amount": amount, "create_time": f"2024-01-0{day} 10:00:00", "consignee": "x" * 50}


def line(number, of, sku="1", units="1"):
    return {"id": number, "order_id": of, "sku_id": sku, "sku_num": units, "sku_name": "x" * 50}


CHANGES = [
    (1, "order_info", "INSERT", [order("1", "a", "1.50"), order("2", "a", day=3), order("3", None), order(None, "a")]),
    (2, "order_info", "INSERT", [order("4", "b"), order("5", "b", "bad", 2)]),
    (3, "order_info", "DELETE", [order("4", "b")]),
    (4, "order_info", "INSERT", [order("4", "c", "7.00", 4)]),  # placed again after it was deleted
    (5, "order_info", "INSERT", [order("4", "d", "8.00", 5), order("1", "d")]),  # replays of present orders
    (6, "order_info", "UPDATE", [order("2", "a", "2.25", 3)]),
    (7, "order_info", "INSERT", [order("6", "e")]),
    (8, "order_info", "DELETE", [order("6", "e")]),
    (9, "order_info", "UPDATE", [[("id", "old"), (None, "?"), ("id", "7"), ("user_id", "f")], None]),  # the last value of a name counts
    (10, "order_info", "INSERT", None),
    (11, "order_detail", "INSERT", [line("1", "1"), line("2", "2", "2", "3"), line(None, "4"), line(None, "4"), line("3", "6"), None]),
    (12, "order_detail", "INSERT", [line("2", "2", "1", "9"), line("4", "5", "?"), line("5", "5", "2", None)]),  # line 2 was there before
]


def test_profiles_of_redelivered_and_odd_changes(spark):
    catalog = spark.createDataFrame([(1, "food"), (2, "books")], "sku_id long, category1_name string")
    logins = spark.createDataFrame([("a", "m"), ("a", "m"), ("a", ""), ("b", None), (None, "m")], "user_id string, mid string")
    for changes in (CHANGES, [*CHANGES[::-1], *CHANGES, CHANGES[2]]):
        entries = change_log(spark, changes)
        lines = P.first_images(entries, CL.DETAIL_TABLE, ["order_id", "sku_id", "sku_num"])
        assert sorted(map(tuple, B.buyer_profiles(O.current_state(entries), lines, catalog, logins).collect())) == [
            ("a", 2, 3.75, "2024-01-01", "2024-01-03", "books", 1), ("b", 1, 0.0, "2024-01-02", "2024-01-02", "books", 0),
            ("c", 1, 7.0, "2024-01-04", "2024-01-04", "food", 0), ("f", 1, 0.0, None, None, None, 0)]


def test_both_ways_to_resolve_orders_agree(spark):
    ops = O.order_ops(change_log(spark, CHANGES)).withColumn("set_seq", F.col("entry_seq"))
    joined, narrow = (sorted(map(str, O.resolve(ops, way).collect())) for way in (False, True))
    assert joined == narrow and len(joined) == 6


def test_order_changes_are_shuffled_once_and_without_unused_fields(spark):
    entries = change_log(spark, CHANGES)
    plan = O.current_state(entries)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    images = [pairs for row in CL.only_fields(entries, ["id"]).collect() for x in row.rows or [] for pairs in x if pairs]
    assert {pair.name for pairs in images for pair in pairs} == {"id"}
