"""The history of orders and the sale lines, when changes land in parts, out of order and more than once."""

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketpulse.operators import order_history as H
from marketpulse.sources import tables as S
from marketpulse.streaming import jobs, order_tables
from tests.oracle import assert_same


def _land(folder, part, table):
    path = os.path.join(folder, f"part-{part}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))


@pytest.fixture
def parts(odd):
    """The change log in six parts: late entries first, one part delivered twice, one without orders."""
    [*files] = glob.glob(os.path.join(odd, "change_entries.parquet", "*.parquet")) or [os.path.join(odd, "change_entries.parquet")]
    entries = pa.concat_tables([pq.read_table(file) for file in sorted(files)]).sort_by("entry_seq")
    size = len(entries) // 4 + 1
    first, second, third, fourth = (entries.slice(i * size, size) for i in range(4))
    return [third, first, first.slice(0, 0), fourth, second, first]


CASES = {
    "history": (order_tables.start_order_history, order_tables.merge_order_history, order_tables.read_order_history,
                order_tables.ORDER_HISTORY_JOB_SQL),
    "sale lines": (order_tables.start_sale_lines, order_tables.merge_sale_lines, order_tables.read_sale_lines,
                   order_tables.LIVE_SALE_LINES_JOB_SQL),
}


@pytest.mark.parametrize("case", CASES)
def test_parts_in_any_order(spark, odd, parts, tmp_path, case):
    start, merge, read, sql = CASES[case]
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    for number, part in enumerate(parts):
        _land(landing, number, part)
        # Each part is a run of its own, which goes on from the checkpoint.
        jobs.await_all([start(S.stream_change_entries(spark, str(landing), 1), out)])
        if number in (1, 3):
            merge(spark, out)
    assert_same(read(spark, out), odd, sql)
    merge(spark, out)
    assert_same(read(spark, out), odd, sql)


def test_orders_as_of(spark, odd):
    history = order_tables.order_history_job(spark, odd)
    last = history.agg(F.max("valid_from").cast("string")).first()[0]
    current = history.where("valid_to IS NULL").select("id", "version")
    assert sorted(H.orders_as_of(history, last).select("id", "version").collect()) == sorted(current.collect())
    assert H.orders_as_of(history, "2000-01-01 00:00:00").isEmpty()
