"""Invariants between queries, brute-force checks and plan properties."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketpulse.plans import activity, orders, reports, search
from marketpulse.streaming import jobs


def _exact_distinct(folder, per_hour):
    """Brute force over the raw file: distinct mids per UTC date (and hour) of startups."""
    out = {}
    for r in pq.read_table(os.path.join(folder, "log_lines.parquet")).to_pylist():
        try:
            doc = json.loads(r["body"])
        except Exception:
            continue
        if not isinstance(doc, dict) or doc.get("type") != "startup":
            continue
        mid = doc.get("mid")
        if not isinstance(mid, str) or mid == "":
            continue
        t = r["arrival_time"]
        key = (t.strftime("%Y-%m-%d"), t.strftime("%H")) if per_hour else t.strftime("%Y-%m-%d")
        out.setdefault(key, set()).add(mid)
    return {k: len(v) for k, v in out.items()}


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approx_dau_within_bound(spark, odd):
    exact = _exact_distinct(odd, per_hour=False)
    got = {r.log_date: r.dau_estimate for r in activity.approx_dau_by_day(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_hourly_stream_within_bound(spark, odd):
    exact = _exact_distinct(odd, per_hour=True)
    got = {(r.log_date, r.log_hour): r.devices_estimate
           for r in jobs.approx_hourly_active_devices(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_hours_add_up_to_day(spark, odd):
    for day in ("2024-06-03", "2024-06-28"):
        total = activity.dau_total(spark, odd, day).first().dau
        hours = activity.dau_by_hour(spark, odd, day).agg(F.sum("devices")).first()[0] or 0
        assert hours == total
        amount = orders.order_amount_total(spark, odd, day).first().order_amount
        by_hour = orders.order_amount_by_hour(spark, odd, day).agg(F.sum("order_amount")).first()[0] or 0
        assert abs(by_hour - amount) < 0.005 * 24


def test_dimension_splits_add_up(spark, odd):
    daily = {r.log_date: r.dau for r in activity.dau_by_day(spark, odd).collect()}
    for dim in ("area", "os", "ch", "vs", "appid"):
        split = activity.dau_by_dimension(spark, odd, dim).groupBy("log_date").agg(F.sum("devices").alias("n"))
        assert {r.log_date: r.n for r in split.collect()} == daily
    with pytest.raises(ValueError):
        activity.dau_by_dimension(spark, odd, "uid")


def test_pages_are_disjoint_and_cover_all_hits(spark, odd):
    day, keyword = "2024-06-12", "black"
    total = search.search_total(spark, odd, day, keyword).first().total
    assert total > 10
    seen = []
    for page_no in range(1, total // 7 + 3):
        seen += [r.position for r in search.search_page(spark, odd, day, keyword, page_no, 7).collect()]
    assert sorted(seen) == list(range(1, total + 1))
    ranked = [r.position for r in search.search_rank(spark, odd, day, keyword).collect()]
    assert sorted(ranked) == list(range(1, total + 1))
    with pytest.raises(ValueError):
        search.search_page(spark, odd, day, keyword, 0, 10)


def test_sale_search_empty_page_and_json(spark, odd):
    far = search.sale_search(spark, odd, "2024-06-12", "black", page_no=10_000, page_size=10).collect()
    assert len(far) == 1 and far[0].position is None and far[0].total > 0
    res = search.sale_search(spark, odd, "2024-06-12", "black", 1, 5)
    doc = json.loads(search.search_response_json(res).first().payload)
    assert doc["total"] == far[0].total
    assert [g["options"][0]["value"] for g in doc["stat"]] == [far[0].share_m, far[0].share_under_20]
    assert [d["position"] for d in doc["detail"]] == [1, 2, 3, 4, 5]
    none = search.sale_search(spark, odd, "2024-06-12", "no-such-word", 1, 5).collect()
    assert len(none) == 1 and none[0].total == 0 and none[0].share_m == 0.0


def test_payloads_agree_with_flat_reports(spark, odd):
    day = "2024-06-15"
    totals = {r.id: r.value for r in reports.daily_totals(spark, odd, day).collect()}
    payload = json.loads(reports.totals_payload(spark, odd, day).first().payload)
    assert [p["id"] for p in payload] == ["dau", "newmid", "orderAmount"]
    assert {p["id"]: p["value"] for p in payload} == totals
    for metric in ("dau", "orderAmount"):
        flat = reports.hourly_comparison(spark, odd, metric, day).collect()
        doc = json.loads(reports.hourly_payload(spark, odd, metric, day).first().payload)
        assert doc["today"] == {r.hour: pytest.approx(r.today) for r in flat if r.today}
        assert doc["yesterday"] == {r.hour: pytest.approx(r.yesterday) for r in flat if r.yesterday}
    with pytest.raises(ValueError):
        reports.hourly_comparison(spark, odd, "newmid", day)
    with pytest.raises(ValueError):
        reports.hourly_payload(spark, odd, "bogus", day)


def test_empty_day_gives_zeros(spark, odd):
    rows = reports.daily_totals(spark, odd, "2001-01-01").collect()
    assert [(r.id, r.value) for r in rows] == [("dau", 0.0), ("newmid", 0.0), ("orderAmount", 0.0)]
    hours = reports.hourly_comparison(spark, odd, "orderAmount", "2001-01-01").collect()
    assert len(hours) == 24 and all(r.today == 0 and r.yesterday == 0 for r in hours)


def test_stream_keys_equal_batch_keys(spark, odd):
    stream = jobs.dau_job(spark, odd).select("log_date", "mid")
    batch = activity.dau_rebuild_from_archive(spark, odd).select("log_date", "mid")
    assert stream.count() == batch.count() == stream.distinct().count()
    assert stream.subtract(batch).count() == 0


def test_dau_job_rows_are_consistent_with_a_startup(spark, odd):
    got = jobs.dau_job(spark, odd)
    parsed = activity.parse_startups(spark, odd).drop("log_offset")
    cond = None
    for c in got.columns:
        eq = got[c].eqNullSafe(parsed[c])
        cond = eq if cond is None else cond & eq
    assert got.join(parsed, cond, "left_anti").count() == 0


def test_export_twice_replaces_only_that_day(spark, odd, tmp_path):
    target = str(tmp_path / "sales")
    first = search.sale_export_job(spark, odd, "2024-06-01", target).count()
    second_day = search.sale_export_job(spark, odd, "2024-06-02", target).count()
    again = search.sale_export_job(spark, odd, "2024-06-02", target).count()
    stored = spark.read.schema(search.export_schema()).parquet(target)
    counts = {r.dt: r["count"] for r in stored.groupBy("dt").count().collect()}
    assert counts == {"2024-06-01": first, "2024-06-02": second_day} and again == second_day
    with pytest.raises(ValueError):
        search.sale_export_job(spark, odd, "06/02/2024", target)
    with pytest.raises(ValueError):
        search.export_day(spark, odd, None, target)


def test_repartitioning_changes_nothing(spark, odd):
    from marketpulse.operators import activity as A
    from marketpulse.operators import logs as L
    from marketpulse.plans import common as C
    base = L.startups(C.logs(spark, odd))
    a = A.dau_by_day(base).collect()
    b = A.dau_by_day(base.repartition(13, "mid")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filters_reach_the_scan(spark, odd):
    plan = _plan(activity.dau_total(spark, odd, "2024-06-03"))
    assert "PushedFilters: [IsNotNull(arrival_time), GreaterThanOrEqual(arrival_time" in plan
    plan = _plan(search.search_total(spark, odd, "2024-06-03", "black"))
    assert "EqualTo(dt,2024-06-03)" in plan


def test_plans_hold_no_python_udf(spark, odd):
    for df in (activity.parse_startups(spark, odd), orders.order_current_state(spark, odd),
               search.sale_search(spark, odd, "2024-06-03", "black"), activity.late_startups(spark, odd)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_body_is_parsed_once_per_row(spark, odd):
    plan = _plan(activity.dau_by_day(spark, odd))
    assert plan.count("parseJson") == 1


def test_search_on_exported_table_equals_raw(spark, odd, tmp_path):
    from marketpulse.plans import common
    table = str(tmp_path / "search_table")
    search.sale_export_backfill(spark, odd, table)
    words = common.dictionary(spark, odd)
    for keyword in ("black", "qubi 手机", "nothing-here"):
        a = search.sale_search(spark, odd, "2024-06-12", keyword, 1, 5).collect()
        b = search.search_exported(spark, table, words, "2024-06-12", keyword, 1, 5).collect()
        assert a == b
        ra = search.search_rank(spark, odd, "2024-06-12", keyword).orderBy("position").collect()
        rb = search.rank_exported(spark, table, words, "2024-06-12", keyword).orderBy("position").collect()
        assert ra == rb
    plan = search.exported_day_rows(spark, table, "2024-06-12")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "(dt" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_results_do_not_depend_on_session_time_zone(spark, odd):
    cases = [
        lambda: activity.dau_by_day(spark, odd),
        lambda: activity.parse_startups(spark, odd),
        lambda: activity.late_startups(spark, odd),
        lambda: activity.cumulative_devices(spark, odd),
        lambda: activity.dau_total(spark, odd, "2024-06-03"),
        lambda: reports.hourly_comparison(spark, odd, "dau", "2024-06-03"),
        lambda: orders.late_order_inserts(spark, odd),
        lambda: orders.change_log_audit(spark, odd),
        lambda: orders.revenue_day_over_day(spark, odd),
    ]
    expected = [sorted(map(tuple, make().collect()), key=repr) for make in cases]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for make, want in zip(cases, expected):
            assert sorted(map(tuple, make().collect()), key=repr) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_rebuild_replaces_only_its_days(spark, odd, tmp_path):
    target = str(tmp_path / "dau")
    full = activity.dau_rebuild_from_archive(spark, odd, target)
    before = {r.log_date: r["count"] for r in full.groupBy("log_date").count().collect()}
    again = activity.dau_rebuild_from_archive(spark, odd, target, days=["2024-06-03", "2024-06-04"])
    assert {r.log_date for r in again.select("log_date").distinct().collect()} == {"2024-06-03", "2024-06-04"}
    stored = spark.read.schema(activity.REBUILT_SCHEMA).parquet(target)
    after = {r.log_date: r["count"] for r in stored.groupBy("log_date").count().collect()}
    assert after == before


def test_steps_agree_with_the_jobs(spark, odd):
    from marketpulse.plans import steps
    routed = {r.log_offset for r in steps.route_logs(spark, odd).collect()}
    stamped = {r.log_offset: json.loads(r.stamped) for r in steps.stamp_logs(spark, odd).collect()}
    ingest = {r.log_offset: json.loads(r.stamped) for r in jobs.log_ingest_job(spark, odd).collect()}
    assert set(stamped) == routed and stamped == ingest
    assert jobs.topic_sink(spark, odd).count() == len(routed)
    archive = jobs.raw_log_archive(spark, odd)
    assert sorted(json.loads(r.value)["ts"] for r in archive.collect()) == sorted(d["ts"] for d in ingest.values())
    keys = sorted((r.log_date, r.mid) for r in steps.first_startup(spark, odd).collect())
    stream = sorted((r.log_date, r.mid) for r in jobs.stream_daily_dedup(spark, odd).collect())
    late = sorted((r.log_date, r.mid) for r in jobs.stream_late_rows(spark, odd).collect())
    assert sorted(stream + late) == keys
    assert sorted((r.log_date, r.mid) for r in jobs.stream_resume(spark, odd).collect()) == stream
    assert sorted((r.log_date, r.mid) for r in jobs.stream_micro_batches(spark, odd).collect()) == stream
    names = sorted(r.name for r in steps.json_payloads(spark, odd).collect())
    assert names == ["hourly", "search", "totals"]
    camel = {(r.entry_seq, r.row_index): dict(r.image) for r in steps.camel_case_keys(spark, odd).collect()}
    messages = {(r.entry_seq, r.row_index): json.loads(r.message) for r in jobs.order_capture_job(spark, odd).collect()}
    assert camel == messages


def test_touched_partitions_prune_the_scan(spark, tmp_path):
    from marketpulse.sources import sinks
    path = str(tmp_path / "t")
    spark.range(200).select((F.col("id") % 20).cast("int").alias("bucket"), "id") \
        .write.partitionBy("bucket").parquet(path)
    table = spark.read.parquet(path)
    touched = spark.range(5).select((F.col("id") % 3).cast("int").alias("bucket"))
    pruned = sinks.only_partitions(table, touched, "bucket")
    assert sorted({r.bucket for r in pruned.collect()}) == [0, 1, 2]
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert " IN (0,1,2)" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_a_small_batch_does_not_shuffle_the_seen_devices(spark, tmp_path):
    from marketpulse.operators import activity as A
    seen = spark.range(3_000_000).selectExpr("concat('2024-06-0', id % 3) AS log_date", "cast(id AS string) AS mid")
    seen.write.parquet(str(tmp_path / "seen"))
    batch = spark.createDataFrame([("2024-06-00", "3"), ("2024-06-00", "x")], "log_date string, mid string").selectExpr(
        "*", "1L AS log_offset", "timestamp'2024-06-01 00:00:00' AS arrival_time")
    batch.write.parquet(str(tmp_path / "batch"))
    appended = A.unseen_days(spark.read.parquet(str(tmp_path / "seen")), spark.read.parquet(str(tmp_path / "batch")))
    plan = _plan(appended)
    # The seen keys meet the batch's where they are read; only what is left of them is shuffled.
    assert any("BroadcastHashJoin" in line and "LeftSemi" in line for line in plan.splitlines())
    assert [row.mid for row in appended.collect()] == ["x"]
