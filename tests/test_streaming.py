"""Streaming jobs over hand-landed files, one file per micro-batch, with restarts.

Device ids, bodies and change entries below are made up for the tests.
"""

import datetime as dt
import hashlib
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketpulse.operators import activity as A
from marketpulse.operators import logs as L
from marketpulse.streaming import dashboard, jobs, maintained, positions, progress
from marketpulse.sources import tables as S

UTC = dt.timezone.utc
LOG_ARROW = pa.schema([("log_offset", pa.int64()), ("arrival_time", pa.timestamp("us", tz="UTC")),
                       ("collector", pa.string()), ("body", pa.string())])


def _land_logs(folder, index, rows):
    """Write one landed file of (offset, arrival time, body) rows."""
    table = pa.table({"log_offset": [r[0] for r in rows], "arrival_time": [r[1] for r in rows],
                      "collector": ["c1"] * len(rows), "body": [r[2] for r in rows]}, schema=LOG_ARROW)
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def _startup(mid, extra=""):
    return json.dumps({"type": "startup", "mid": mid, "os": "ios"})[:-1] + extra + "}"


def _t(day, hh, mm=0):
    return dt.datetime(2024, 1, day, hh, mm, tzinfo=UTC)


# Ten micro-batches; the watermark is 26 hours.
DEDUP_BATCHES = [
    [("a", _t(1, 9)), ("a", _t(1, 8)), ("b", _t(1, 9, 30))],
    [("a", _t(1, 7, 45))],
    [("c", _t(1, 15))],
    [("c", _t(1, 16))],
    [("c", _t(1, 17))],
    [("a", _t(1, 23))],
    [("a", _t(2, 0, 10))],
    [("z", _t(4, 0))],
    [("z", _t(4, 1))],
    [("late", _t(1, 12))],
]


def _run_dau_batches(spark, batches, restart_each=True):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for mid, t in batch:
            rows.append((offset, t, _startup(mid)))
            offset += 1
        _land_logs(src, i, rows)
        if restart_each:
            jobs.await_all(jobs.start_dau(S.stream_log_lines(spark, src, max_files_per_trigger=1), out))
    if not restart_each:
        jobs.await_all(jobs.start_dau(S.stream_log_lines(spark, src, max_files_per_trigger=1), out))
    return src, out


def _keys(df):
    return sorted((r.log_date, r.mid) for r in df.select("log_date", "mid").collect())


def test_stream_dedup_across_batches_and_restarts(spark):
    src, out = _run_dau_batches(spark, DEDUP_BATCHES)
    stream = jobs.read_stream_dau(spark, out)
    assert _keys(stream) == [("2024-01-01", "a"), ("2024-01-01", "b"), ("2024-01-01", "c"),
                             ("2024-01-02", "a"), ("2024-01-04", "z")]
    # The late startup is behind the watermark; the repair restores its device-day.
    jobs.repair_from_archive(spark, out, S.read_log_lines(spark, src))
    full = jobs.read_dau(spark, out)
    assert _keys(full) == sorted(_keys(stream) + [("2024-01-01", "late")])
    batch = A.device_days(L.startups(S.read_log_lines(spark, src)))
    assert _keys(full) == _keys(batch)


def test_stream_single_run_equals_batch(spark):
    src, out = _run_dau_batches(spark, DEDUP_BATCHES, restart_each=False)
    jobs.repair_from_archive(spark, out, S.read_log_lines(spark, src))
    assert _keys(jobs.read_dau(spark, out)) == _keys(A.device_days(L.startups(S.read_log_lines(spark, src))))


def test_restart_with_repeated_device_day_writes_no_duplicate(spark):
    src, out = _run_dau_batches(spark, DEDUP_BATCHES[:2])
    _land_logs(src, 50, [(100, _t(1, 10), _startup("a")), (100, _t(1, 10), _startup("a"))])
    jobs.await_all(jobs.start_dau(S.stream_log_lines(spark, src, max_files_per_trigger=1), out))
    rows = jobs.read_stream_dau(spark, out).collect()
    assert sorted((r.log_date, r.mid) for r in rows) == [("2024-01-01", "a"), ("2024-01-01", "b")]


def test_short_watermark_is_rejected(spark):
    import pytest
    with pytest.raises(ValueError):
        jobs.check_delay("2 hours")
    with pytest.raises(ValueError):
        jobs.check_delay("1 day")
    assert jobs.check_delay("26 hours") == "26 hours"


def test_first_hour_stream_moves_device_day_to_earlier_hour(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    _land_logs(src, 0, [(0, _t(1, 9), _startup("a")), (1, _t(1, 10), _startup("b"))])
    jobs.await_all([jobs.start_first_hour_counts(S.stream_log_lines(spark, src, 1), out)])
    _land_logs(src, 1, [(2, _t(1, 8), _startup("a")), (3, _t(3, 8), _startup("a"))])
    jobs.await_all([jobs.start_first_hour_counts(S.stream_log_lines(spark, src, 1), out)])
    # A restart with nothing new changes nothing.
    jobs.await_all([jobs.start_first_hour_counts(S.stream_log_lines(spark, src, 1), out)])
    got = sorted(tuple(r) for r in jobs.read_first_hour_counts(spark, out).collect())
    assert got == [("2024-01-01", "08", 1), ("2024-01-01", "10", 1), ("2024-01-03", "08", 1)]


def test_row_counts_do_not_depend_on_batching(spark):
    bodies = [_startup("a"), "{bad", '{"type":"startup"}', '{"type":"event","mid":"q"}', "[]", _startup("b")]
    one, many = tempfile.mkdtemp(prefix="one-"), tempfile.mkdtemp(prefix="many-")
    rows = [(i, _t(1, 9, i), b) for i, b in enumerate(bodies)]
    rows.append(rows[0])
    _land_logs(one, 0, rows)
    for i, r in enumerate(rows):
        _land_logs(many, i, [r])
    sums = []
    for src in (one, many):
        out = tempfile.mkdtemp(prefix="counts-")
        jobs.await_all([jobs.start_row_counts(S.stream_log_lines(spark, src, 1), out)])
        c = spark.read.parquet(os.path.join(out, "counts"))
        sums.append(tuple(c.agg(*[F.sum(x) for x in ("rows_read", "startups", "rejected")]).first()))
    assert sums[0] == sums[1] == (6, 2, 3)


def test_progress_records_counts(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    _land_logs(src, 0, [(0, _t(1, 9), _startup("a")), (1, _t(1, 9), "{bad")])
    queries = jobs.start_dau(S.stream_log_lines(spark, src), out)
    jobs.await_all(queries)
    progress = [p for p in queries[0].recentProgress if p.numInputRows > 0]
    metrics = progress[-1].observedMetrics
    assert metrics["dau_input"]["rows_read"] == 2
    assert metrics["dau_input"]["startups"] == 1
    assert metrics["dau_input"]["rejected"] == 1
    assert metrics["dau_output"]["rows_written"] == 1


CE_ARROW = pa.schema([
    ("entry_seq", pa.int64()), ("binlog_file", pa.string()), ("binlog_pos", pa.int64()),
    ("commit_time", pa.timestamp("us", tz="UTC")), ("entry_type", pa.string()), ("schema_name", pa.string()),
    ("table_name", pa.string()), ("operation", pa.string()),
    ("rows", pa.list_(pa.struct([("before", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
                                 ("after", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])))])))])


def _land_entries(folder, index, entries):
    cols = {f.name: [] for f in CE_ARROW}
    for seq, op, images in entries:
        vals = [seq, "binlog.1", seq * 10, _t(1, 10) + dt.timedelta(minutes=seq), "ROWDATA", "db", "order_info", op,
                [{"before": [{"name": k, "value": v} for k, v in img.items()], "after": None} if op == "DELETE"
                 else {"before": None, "after": [{"name": k, "value": v} for k, v in img.items()]} for img in images]]
        for f, v in zip(CE_ARROW, vals):
            cols[f.name].append(v)
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    pq.write_table(pa.table(cols, schema=CE_ARROW), path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def test_order_streams_resume_without_doubles(spark):
    src, out = tempfile.mkdtemp(prefix="ce-"), tempfile.mkdtemp(prefix="orders-")
    first = {"id": "1", "user_id": "7", "total_amount": "12.50", "consignee_tel": "13800001111",
             "create_time": "2024-01-01 09:59:00"}
    _land_entries(src, 0, [(1, "INSERT", [first, dict(first, id="2", create_time="bad")]),
                           (2, "UPDATE", [dict(first, order_status="1002")])])
    jobs.await_all([jobs.start_orders_from_change_log(S.stream_change_entries(spark, src, 1), out)])
    jobs.await_all([jobs.start_order_amount_by_hour(S.stream_change_entries(spark, src, 1), out)])
    _land_entries(src, 1, [(1, "INSERT", [first, dict(first, id="2", create_time="bad")]),
                           (3, "INSERT", [dict(first, id="3", total_amount="0.25")])])
    jobs.await_all([jobs.start_orders_from_change_log(S.stream_change_entries(spark, src, 1), out)])
    jobs.await_all([jobs.start_order_amount_by_hour(S.stream_change_entries(spark, src, 1), out)])
    orders = jobs.read_orders(spark, out).collect()
    assert sorted((r.entry_seq, r.id, r.consignee_tel, r.total_amount, r.create_hour) for r in orders) == \
        [(1, "1", "1380******", 12.5, "09"), (3, "3", "1380******", 0.25, "09")]
    rejects = spark.read.parquet(os.path.join(out, "order_rejects")).collect()
    assert [(r.entry_seq, r.id) for r in rejects] == [(1, "2")]
    hourly = jobs.read_order_amount_by_hour(spark, out).collect()
    assert [tuple(r) for r in hourly] == [("2024-01-01", "09", 2, 12.75)]


def test_capture_then_order_job_equals_direct_stream(spark, odd):
    chained = jobs.order_job(spark, odd)
    direct = jobs.orders_from_change_log(spark, odd)
    cols = jobs.CHANGE_LOG_ORDER_COLUMNS
    assert sorted(map(tuple, chained.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, direct.select(*cols).collect()), key=repr)


def test_capture_messages_are_camel_case_text(spark, odd):
    msgs = jobs.order_capture_job(spark, odd)
    images = {(r.entry_seq, r.row_index): r.image
              for r in __import__("marketpulse.plans.orders", fromlist=["x"]).changelog_order_rows(spark, odd).collect()}
    got = {(r.entry_seq, r.row_index): json.loads(r.message) for r in msgs.collect()}
    assert set(got) == set(images)
    for key, image in images.items():
        expect = {}
        for name, value in image.items():
            parts = name.split("_")
            expect[parts[0] + "".join(p.capitalize() for p in parts[1:])] = value
        assert got[key] == expect


def test_log_ingest_matches_brute_force(spark, odd):
    """Every JSON-object body once per offset, stamped with its arrival ms, routed by exact type."""
    got = {r.log_offset: r for r in jobs.log_ingest_job(spark, odd).collect()}
    expect = {}
    for r in pq.read_table(os.path.join(odd, "log_lines.parquet")).to_pylist():
        try:
            doc = json.loads(r["body"])
        except Exception:
            continue
        if not isinstance(doc, dict):
            continue
        doc["ts"] = (r["arrival_time"] - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(milliseconds=1)
        topic = "startup" if doc.get("type") == "startup" else "event"
        expect[r["log_offset"]] = (r["arrival_time"].strftime("%Y-%m-%d"), topic, doc)
    assert set(got) == set(expect)
    for offset, (day, topic, doc) in expect.items():
        row = got[offset]
        assert (row.log_date, row.topic, json.loads(row.stamped)) == (day, topic, doc)


def test_log_ingest_archive_and_quarantine(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    _land_logs(src, 0, [(0, _t(1, 9), '{"type":"startup","mid":"a","ts":1}'), (1, _t(2, 9), "{cut"),
                        (0, _t(1, 9), '{"type":"startup","mid":"a","ts":1}')])
    jobs.await_all([jobs.start_log_ingest(S.stream_log_lines(spark, src, 1), out)])
    _land_logs(src, 1, [(2, _t(2, 10), '{"type":"event"}')])
    jobs.await_all([jobs.start_log_ingest(S.stream_log_lines(spark, src, 1), out)])
    archive = spark.read.text(os.path.join(out, "archive"))
    days = sorted((r.log_date.isoformat() if hasattr(r.log_date, "isoformat") else r.log_date,
                   json.loads(r.value)["ts"]) for r in archive.collect())
    assert days == [("2024-01-01", 1704099600000), ("2024-01-02", 1704189600000)]
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert [(r.log_offset, r.body) for r in rejects] == [(1, "{cut")]


def _state_rows(df):
    return sorted(tuple(r) for r in df.select("id", "user_id", "order_status", "total_amount", "create_time",
                                              "operate_time", "tracking_no", "last_entry_seq").collect())


def test_order_state_merges_batches_and_ignores_replays(spark):
    from marketpulse.operators import orders as O
    src, out = tempfile.mkdtemp(prefix="ce-"), tempfile.mkdtemp(prefix="state-")
    a = {"id": "1", "user_id": "7", "order_status": "1001", "total_amount": "5.00", "create_time": "2024-01-01 09:00:00"}
    batches = [
        [(1, "INSERT", [a, dict(a, id="2")]), (2, "UPDATE", [dict(a, order_status="1002")])],
        [(3, "DELETE", [{"id": "2"}]), (4, "INSERT", [dict(a, id="3")])],
        [(2, "UPDATE", [dict(a, order_status="1002")]), (1, "INSERT", [a, dict(a, id="2")]),
         (5, "UPDATE", [dict(a, id="3", order_status="1004")])],
        [(6, "INSERT", [dict(a, id="2", order_status="again")]), (7, "INSERT", [dict(a, id="2", order_status="replay")])],
    ]
    for i, entries in enumerate(batches):
        _land_entries(src, i, [(seq, op, imgs) for seq, op, imgs in entries])
        jobs.await_all([maintained.start_order_state(S.stream_change_entries(spark, src, 1), out)])
        if i % 2:  # every other time the changes stay unmerged
            maintained.merge_order_table(spark, out)
    got = {r.id: (r.order_status, r.last_entry_seq) for r in maintained.read_order_state(spark, out).collect()}
    assert got == {"1": ("1002", 2), "2": ("again", 6), "3": ("1004", 5)}
    batch = O.current_order_table(O.current_state(S.read_change_entries(spark, src)))
    assert _state_rows(maintained.read_order_state(spark, out)) == _state_rows(batch)


def test_device_table_only_lowers_first_times(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="dev-")
    _land_logs(src, 0, [(0, _t(2, 9), _startup("a")), (1, _t(2, 10), _startup("b"))])
    jobs.await_all([maintained.start_device_table(S.stream_log_lines(spark, src, 1), out)])
    maintained.merge_device_table(spark, out)
    _land_logs(src, 1, [(2, _t(1, 8), _startup("a")), (3, _t(3, 8), _startup("b")), (4, _t(3, 9), _startup("c")),
                        (1, _t(2, 10), _startup("b"))])
    jobs.await_all([maintained.start_device_table(S.stream_log_lines(spark, src, 1), out)])
    want = [("a", "2024-01-01", 2, 2), ("b", "2024-01-02", 2, 2), ("c", "2024-01-03", 1, 1)]
    for _ in range(2):  # before and after the second merge
        got = maintained.read_device_table(spark, out).collect()
        assert sorted((r.mid, r.first_date, r.startups, r.active_days) for r in got) == want
        maintained.merge_device_table(spark, out)


def test_appended_device_days_are_seen_next_time(spark, odd, tmp_path):
    table = str(tmp_path / "days")
    maintained.device_day_append_job(spark, odd, table=table)
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("log_date", "mid").distinct().count() \
        == A.device_days(L.startups(S.read_log_lines(spark, S.table_path(odd, "log_lines")))).count()
    assert maintained.device_day_append_job(spark, odd, table=table).count() == 0


def test_compaction_changes_no_device_day(spark):
    src, out = _run_dau_batches(spark, DEDUP_BATCHES)
    jobs.repair_from_late_rows(spark, out)
    rows = sorted(map(tuple, jobs.read_dau(spark, out).collect()), key=str)
    counts = {r.log_date: r for r in maintained.compact_device_days(spark, out).collect()}
    assert {day: r.devices for day, r in counts.items()} == {"2024-01-01": 4, "2024-01-02": 1, "2024-01-04": 1}
    assert counts["2024-01-01"].files_before >= 3 and all(r.files_after == 1 for r in counts.values())
    assert sorted(map(tuple, jobs.read_dau(spark, out).collect()), key=str) == rows
    again = maintained.compact_device_days(spark, out).collect()
    assert {(r.devices, r.files_before, r.files_after) for r in again} == {(4, 1, 1), (1, 1, 1)}
    # The stream goes on; a device-day in the merged version is not added again, repaired ones neither.
    _land_logs(src, 99, [(99, _t(4, 2), _startup("z")), (100, _t(4, 3), _startup("new")), (101, _t(1, 13), _startup("late"))])
    jobs.await_all(jobs.start_dau(S.stream_log_lines(spark, src, max_files_per_trigger=1), out))
    jobs.repair_from_late_rows(spark, out)
    assert _keys(jobs.read_dau(spark, out)) == sorted([(r[0], r[1]) for r in rows] + [("2024-01-04", "new")])


def test_compaction_counts_days_and_files_in_one_read(spark):
    """A repair that ran ahead of the stream holds device-days that the stream wrote too, and one that it dropped."""
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="dau-")
    _land_logs(src, 0, [(0, _t(4, 9), _startup("a")), (1, _t(4, 10), _startup("b"))])
    _land_logs(src, 1, [(2, _t(5, 9), _startup("a"))])
    jobs.repair_from_archive(spark, out, S.read_log_lines(spark, src))
    jobs.await_all(jobs.start_dau(S.stream_log_lines(spark, src, max_files_per_trigger=1), out))
    _land_logs(src, 2, [(3, _t(1, 9), _startup("late"))])
    jobs.repair_from_archive(spark, out, S.read_log_lines(spark, src))
    stored = [os.path.basename(os.path.dirname(folder) if "batch_id" in folder else folder) for part in ("dau/batches", "repair")
              for folder, _, names in os.walk(os.path.join(out, part)) for name in names if name.endswith(".parquet")]
    days = maintained.compact_device_days(spark, out)
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, days.collect())) == [
        (day, devices, stored.count(f"log_date={day}"), 1) for day, devices in (("2024-01-01", 1), ("2024-01-04", 2), ("2024-01-05", 1))]
    assert plan.count("FileScan parquet") == 1


def test_late_capture_repairs_like_the_archive(spark):
    src, out = _run_dau_batches(spark, DEDUP_BATCHES)
    late = spark.read.parquet(os.path.join(out, "late_startups")).collect()
    assert [r.mid for r in late] == ["late"]
    jobs.repair_from_late_rows(spark, out)
    keys = _keys(jobs.read_dau(spark, out))
    assert keys == _keys(A.device_days(L.startups(S.read_log_lines(spark, src))))
    # A second repair writes the same rows.
    jobs.repair_from_late_rows(spark, out)
    assert _keys(jobs.read_dau(spark, out)) == keys


def test_repair_builds_only_the_device_days_that_are_missing(spark, capsys):
    _, out = _run_dau_batches(spark, DEDUP_BATCHES[-3:])
    missing = jobs.repair_from_late_rows(spark, out)
    assert [(row.log_date, row.mid) for row in jobs.read_repaired(spark, out).collect()] == [("2024-01-01", "late")]
    missing.explain()
    plan = capsys.readouterr().out
    assert plan.index("min_by") < plan.index("LeftAnti")  # a plan lists its last step first


# The fourth log arrived 20 days before the others and landed after them.
VERY_LATE = [(0, _t(25, 9), _startup("a")), (1, _t(25, 10), "{cut"), (2, _t(26, 9), _startup("b")),
             (3, _t(5, 9), _startup("old")), (4, _t(26, 10), _startup("c")), (3, _t(5, 9), _startup("old"))]


def _land_both_ways(rows):
    one, many = tempfile.mkdtemp(prefix="one-"), tempfile.mkdtemp(prefix="many-")
    _land_logs(one, 0, rows)
    for i, row in enumerate(rows):
        _land_logs(many, i, [row])
    return one, many


def test_no_log_is_lost_however_late_it_lands(spark):
    for src in _land_both_ways(VERY_LATE):
        out = tempfile.mkdtemp(prefix="out-")
        jobs.await_all([jobs.start_log_ingest(S.stream_log_lines(spark, src, 1), out),
                        jobs.start_row_counts(S.stream_log_lines(spark, src, 1), out)])
        topics = jobs.read_table(spark, os.path.join(out, "topics"), jobs.ROUTED_SCHEMA).collect()
        assert sorted(r.log_offset for r in topics) == [0, 2, 3, 4]
        assert spark.read.text(os.path.join(out, "archive")).count() == 4
        counts = spark.read.parquet(os.path.join(out, "counts"))
        assert tuple(counts.agg(*[F.sum(c) for c in ("rows_read", "startups", "rejected")]).first()) == (5, 4, 1)


def test_no_device_day_is_lost_however_late_it_lands(spark):
    days = [("2024-01-05", "old"), ("2024-01-25", "a"), ("2024-01-26", "b"), ("2024-01-26", "c")]
    for src in _land_both_ways(VERY_LATE):
        out = tempfile.mkdtemp(prefix="out-")
        jobs.await_all(jobs.start_dau(S.stream_log_lines(spark, src, 1), out))
        jobs.repair_from_late_rows(spark, out)
        assert _keys(jobs.read_dau(spark, out)) == days


def test_late_startups_are_kept_when_their_query_lags_or_leads(spark):
    _, src = _land_both_ways(VERY_LATE)
    days = [("2024-01-05", "old"), ("2024-01-25", "a"), ("2024-01-26", "b"), ("2024-01-26", "c")]
    out = tempfile.mkdtemp(prefix="out-")
    # The deduplication takes one file at a time, the other query catches up in a single batch.
    first, lagging = jobs.start_dau(S.stream_log_lines(spark, src, 1), out)
    lagging.stop()
    jobs.await_all([first])
    first, second = jobs.start_dau(S.stream_log_lines(spark, src), out)
    jobs.await_all([first, second])
    jobs.repair_from_late_rows(spark, out)
    assert _keys(jobs.read_dau(spark, out)) == days
    # A device-day that both the repair and the stream wrote counts once.
    out = tempfile.mkdtemp(prefix="out-")
    first, second = jobs.start_dau(S.stream_log_lines(spark, src), out)
    jobs.await_all([first, second])
    late = spark.read.parquet(os.path.join(out, "late_startups"))
    assert {r.mid for r in late.collect()} == {"old"}
    stream = jobs.read_stream_dau(spark, out)
    stream.where("mid = 'old'").write.partitionBy("log_date").parquet(os.path.join(out, "repair", "version=-1"))
    assert _keys(jobs.read_dau(spark, out)) == days


def test_no_order_is_lost_however_late_it_lands(spark):
    src, out = tempfile.mkdtemp(prefix="ce-"), tempfile.mkdtemp(prefix="orders-")
    order = {"id": "1", "create_time": "2024-01-01 09:59:00"}
    for i, seq in enumerate([30_000, 50_000, 10, 50_000]):  # _land_entries commits an entry seq minutes after day 1
        _land_entries(src, i, [(seq, "INSERT", [order])])
    jobs.await_all([jobs.start_orders_from_change_log(S.stream_change_entries(spark, src, 1), out)])
    assert sorted(r.entry_seq for r in jobs.read_orders(spark, out).collect()) == [10, 30_000, 50_000]


def test_no_record_is_lost_however_far_behind_its_position_is(spark):
    """As in part files read by their time, or partitions of a topic (2^40 offsets apart)."""
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    offsets = [3 << 40, 50_000_000, (3 << 40) + 1, 7, 50_000_001, 7, 3 << 40]
    for i, offset in enumerate(offsets):
        _land_logs(src, i, [(offset, _t(1, 9), _startup("a"))])
    jobs.await_all([jobs.start_log_ingest(S.stream_log_lines(spark, src, 1), out),
                    jobs.start_row_counts(S.stream_log_lines(spark, src, 1), out),
                    maintained.start_device_table(S.stream_log_lines(spark, src, 1), out)])
    topics = jobs.read_table(spark, os.path.join(out, "topics"), jobs.ROUTED_SCHEMA).collect()
    assert sorted(r.log_offset for r in topics) == sorted(set(offsets))
    assert spark.read.parquet(os.path.join(out, "counts")).agg(F.sum("rows_read")).first()[0] == 5
    assert [r.startups for r in maintained.read_device_table(spark, out).collect()] == [5]
    src, out = tempfile.mkdtemp(prefix="ce-"), tempfile.mkdtemp(prefix="orders-")
    order = {"id": "1", "create_time": "2024-01-01 09:59:00"}
    for i, seq in enumerate([50_000_000, 50_000_001, 10, 50_000_000, 10]):
        _land_entries(src, i, [(seq, "INSERT", [order])])
    jobs.await_all([jobs.start_order_capture(S.stream_change_entries(spark, src, 1), out)])
    messages = spark.read.parquet(os.path.join(out, "messages")).collect()
    assert sorted(r.entry_seq for r in messages) == [10, 50_000_000, 50_000_001]


def test_dashboard_equals_the_reports_over_raw_tables(spark, odd):
    from tests.oracle import assert_same
    out = tempfile.mkdtemp(prefix="board-")
    for day in ("2024-06-03", "2024-06-28"):  # the second refresh finds nothing new and answers from the same tables
        assert_same(dashboard.dashboard_refresh_job(spark, odd, day, out), odd, dashboard.dashboard_sql(f"'{day}'"))


def test_state_stays_small_over_many_batches(spark):
    """What a stream remembers, and the files that a batch reads of it, don't grow with the number of batches."""
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    offsets = [[at, at + 1, max(at - 9, 0)] for at in range(0, 48, 2)]  # each file repeats an earlier record
    for i, batch in enumerate(offsets):
        _land_logs(src, i, [(offset, _t(1, 9), _startup("a")) for offset in batch])
    query = jobs.start_log_ingest(S.stream_log_lines(spark, src, 1), out)
    jobs.await_all([query])
    assert not any(progress.stateOperators for progress in query.recentProgress)
    ranges = positions.read_ranges(spark, jobs.ranges_path(out, "ingest"), len(offsets) - 1)
    assert [(row["first"], row["last"]) for row in ranges.collect()] == [(0, 47)]
    files = [name for _, _, names in os.walk(jobs.ranges_path(out, "ingest")) for name in names if name.endswith(".parquet")]
    assert len(files) <= positions.SLOTS
    topics = jobs.read_table(spark, os.path.join(out, "topics"), jobs.ROUTED_SCHEMA)
    assert sorted(row.log_offset for row in topics.collect()) == list(range(48))


def test_ingest_reads_each_log_once(spark):
    """Copies within a batch, copies of earlier batches and rejects included."""
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    batches = [[0, 1, 1, 2], [2, 3, 9], [1, 2], [4, 5]]  # made-up logs; every third body is cut off
    for i, offsets in enumerate(batches):
        _land_logs(src, i, [(at, _t(1, 9), "{cut" if at % 3 == 0 else _startup("a")) for at in offsets])
    query = jobs.start_log_ingest(S.stream_log_lines(spark, src, 1), out)
    jobs.await_all([query])
    assert [progress.numInputRows for progress in query.recentProgress if progress.numInputRows] == [len(x) for x in batches]
    ranges = positions.read_ranges(spark, jobs.ranges_path(out, "ingest"), len(batches) - 1)
    assert sorted((row["first"], row["last"]) for row in ranges.collect()) == [(0, 5), (9, 9)]
    stored = [spark.read.parquet(os.path.join(out, name)) for name in ("topics", "rejects")]
    assert [sorted(row.log_offset for row in rows.collect()) for rows in stored] == [[1, 2, 4, 5], [0, 3, 9]]


def test_positions_are_gathered_before_they_are_merged(spark):
    ats = [*range(100, 6_500), *range((1 << 20) - 3, (1 << 20) + 2), -1, 0, 7, 7, None]
    gathered = positions.runs(spark.createDataFrame([(at,) for at in ats], "at long"), "at")
    assert gathered.count() <= 6_400 // 64 + 8
    assert sorted(tuple(row) for row in positions.merged(gathered).select("block", "first", "last").collect()) == [
        (-1, -1, -1), (0, 0, 0), (0, 7, 7), (0, 100, 6_499), (0, (1 << 20) - 3, (1 << 20) - 1), (1, 1 << 20, (1 << 20) + 1)]


def test_only_rows_dealt_out_by_position_are_sorted(spark, capsys):
    """Tasks that read logs don't sort all they have read to look for copies."""
    logs = spark.range(100).select(F.col("id").alias("log_offset"), F.col("id").cast("string").alias("body"))
    positions.unseen(logs, "log_offset", positions.read_ranges(spark, "", -1)).explain()
    before, dealt, read = capsys.readouterr().out.partition("Exchange hashpartitioning(log_offset")
    assert dealt and "Sort" in before and "Sort" not in read


def test_a_busy_day_is_written_by_as_many_tasks_as_it_needs(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    for i in range(16):  # made-up ids that hardly compress, all of one day
        _land_logs(src, i, [(n, _t(1, 9), _startup(hashlib.sha256(b"%d" % n).hexdigest())) for n in range(i * 500, i * 500 + 500)])
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20k")
    try:
        jobs.await_all([jobs.start_log_ingest(S.stream_log_lines(spark, src), out)])
    finally:
        spark.conf.set(size, before)
    archive = spark.read.text(os.path.join(out, "archive"))
    assert archive.count() == 8_000
    assert archive.select(F.input_file_name()).distinct().count() > 4


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    written = {}
    run = positions.once(lambda rows, batch_id: written.update({batch_id: sorted(row.at for row in rows.collect())}), str(tmp_path), "at")
    for batch_id, ats in enumerate([[1, 2, 2], [3, 1], [(1 << 20) - 1, 1 << 20, 9], [2, 9, 10]]):
        for _ in range(2):
            run(spark.createDataFrame([(at,) for at in ats], "at long"), batch_id)
    assert written == {0: [1, 2], 1: [3], 2: [9, (1 << 20) - 1, 1 << 20], 3: [10]}


def test_counts_of_each_batch_are_stored(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    for i, rows in enumerate([[_startup("a"), _startup("a"), "{bad"], [_startup("a"), _startup("b")], ["[]"]]):
        _land_logs(src, i, [(10 * i + n, _t(1, 9), body) for n, body in enumerate(rows)])
    queries = jobs.start_dau(S.stream_log_lines(spark, src, 1), out)
    counts = progress.BatchCounts(queries[0], os.path.join(out, "batches"))
    jobs.await_all(queries)
    counts.finish()
    stored = progress.read_batch_counts(spark, os.path.join(out, "batches")).orderBy("batch_id").collect()
    assert [tuple(row) for row in stored] == [(0, 3, 2, 1, 1), (1, 2, 2, 0, 1), (2, 1, 0, 1, 0)]


def test_reports_read_parsed_logs_and_one_folder_of_new_devices(spark, odd, tmp_path):
    out = str(tmp_path)
    report = maintained.daily_activity_job(spark, odd, out)
    plan = report._jdf.queryExecution().toString()
    assert "parsed" in plan and "parseJson" not in plan and "parse_json" not in plan
    dashboard.dashboard_refresh_job(spark, odd, "2024-06-03", out)
    for row in report.collect():
        new = maintained.read_new_devices(spark, out, row.log_date)
        assert new.count() == row.new_devices
        assert "PartitionFilters: [isnotnull(first_day" in new._jdf.queryExecution().toString()


def test_a_huge_amount_does_not_stop_the_dashboard(spark, tmp_path):
    src, out = tempfile.mkdtemp(prefix="ce-"), str(tmp_path)
    order = {"id": "1", "create_time": "2024-01-01 09:59:00", "total_amount": "1" + "0" * 31}
    _land_entries(src, 0, [(1, "INSERT", [order, dict(order, total_amount="2.50")])])
    jobs.await_all([jobs.start_orders_from_change_log(S.stream_change_entries(spark, src, 1), out)])
    got = {(row.metric, row.hour): row.today for row in dashboard.read_dashboard(spark, out, "2024-01-01").collect()}
    assert got["orderAmount", "all"] == got["orderAmount", "09"] == 2.5
