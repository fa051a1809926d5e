"""Column functions and operators on small hand-built rows, odd rows included.

All rows, device ids, order ids and phone numbers here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketpulse.functions import numbers as N
from marketpulse.functions import text as X
from marketpulse.functions import timefmt as TF
from marketpulse.operators import activity as A
from marketpulse.operators import changelog as CL
from marketpulse.operators import logs as L
from marketpulse.operators import orders as O
from marketpulse.operators import search as SR
from marketpulse.sources import tables as S

UTC = dt.timezone.utc


def _logs(spark, bodies, start=dt.datetime(2024, 1, 1, 9, tzinfo=UTC)):
    rows = [(i, start + dt.timedelta(minutes=i), "c1", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, S.LOG_LINES_SCHEMA)


def test_route_type_exactly_startup(spark):
    bodies = ['{"type":"startup","mid":"a"}', '{"type":"Startup","mid":"a"}', '{"type":"event"}',
              '{"mid":"a"}', '{"type":" startup","mid":"a"}', '{"type":null}']
    docs = L.with_document(_logs(spark, bodies))
    got = [r.t for r in docs.select(L.route("doc").alias("t")).orderBy("log_offset").collect()]
    assert got == ["startup", "event", "event", "event", "event", "event"]


def test_stamp_replaces_ts_and_keeps_types(spark):
    df = spark.createDataFrame([('{"a":1,"ts":3,"b":"x","c":[1,{"d":null}],"e":1.50}',
                                 dt.datetime(1970, 1, 1, 0, 0, 0, 99000, tzinfo=UTC))],
                               "body string, arrival_time timestamp")
    docs = L.with_document(df)
    out = json.loads(docs.select(L.stamp("doc", "arrival_time").alias("s")).first().s)
    assert out == {"a": 1, "ts": 99, "b": "x", "c": [1, {"d": None}], "e": 1.5}
    assert isinstance(out["a"], int)


def test_startup_rejects(spark):
    bodies = ['{bad', '{"type":"startup"}', '{"type":"startup","mid":""}', '{"type":"startup","mid":7}',
              '{"type":"startup","mid":null}', '[]', 'null', '', '{"type":"event"}',
              '{"type":"startup","mid":"m"}', '"text"', '{"type":"Startup"}']
    got = {r.log_offset: r.reason for r in L.rejects(_logs(spark, bodies)).collect()}
    assert got == {0: "not_json", 1: "no_mid", 2: "no_mid", 3: "no_mid", 4: "no_mid", 5: "not_json",
                   6: "not_json", 7: "not_json", 10: "not_json"}


def test_startups_keep_mid_exactly_and_numbers_as_digits(spark):
    bodies = ['{"type":"startup","mid":" A ","uid":12345,"vs":"1.2"}', '{"type":"startup","mid":"a","uid":"7"}']
    rows = L.startups(_logs(spark, bodies), fields=("uid", "vs", "ch")).orderBy("log_offset").collect()
    assert [(r.mid, r.uid, r.vs, r.ch) for r in rows] == [(" A ", "12345", "1.2", None), ("a", "7", None, None)]


def test_event_integer_fields(spark):
    bodies = ['{"type":"event","pgid":"12","npgid":3.5,"itemid":7}', '{"type":"event","pgid":"x","itemid":"7"}']
    rows = L.events(_logs(spark, bodies), int_fields=("pgid", "npgid"), integer_only=("itemid",)) \
        .orderBy("log_offset").collect()
    assert [(r.pgid, r.npgid, r.itemid) for r in rows] == [(12, None, 7), (None, None, None)]


def test_time_buckets_utc_edges(spark):
    df = spark.createDataFrame([(1704153599999,), (1704153600000,)], "ms long") \
        .select(F.timestamp_millis("ms").alias("t"))
    rows = df.select(TF.utc_day("t").alias("d"), TF.utc_hour("t").alias("h"),
                     TF.utc_hour_minute("t").alias("m"), TF.epoch_millis("t").alias("ms")).collect()
    assert [tuple(r) for r in rows] == [("2024-01-01", "23", "23:59", 1704153599999),
                                         ("2024-01-02", "00", "00:00", 1704153600000)]


def test_time_buckets_stay_utc_in_another_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([(1704153599999,)], "ms long").select(F.timestamp_millis("ms").alias("t"))
        r = df.select(TF.utc_day("t").alias("d"), TF.utc_hour("t").alias("h")).first()
        assert (r.d, r.h) == ("2024-01-01", "23")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_previous_day_and_day_validation():
    assert TF.previous_day("2024-03-01") == "2024-02-29"
    assert TF.previous_day("2024-01-01") == "2023-12-31"
    for bad in ["2024-1-01", "2024-02-30", "yesterday", None, "2024-01-01 00:00"]:
        with pytest.raises(ValueError):
            TF.parse_day(bad)


def test_db_time_parts(spark):
    df = spark.createDataFrame([("2024-01-02 07:05:59",), ("2024-01-02T07:05:59",), (None,)], "t string")
    rows = df.select(TF.is_db_time("t").alias("ok"), TF.db_time_day("t").alias("d"),
                     TF.db_time_hour("t").alias("h"), TF.db_time_hour_minute("t").alias("m")).collect()
    assert tuple(rows[0]) == (True, "2024-01-02", "07", "07:05")
    assert rows[1].ok is False and rows[2].ok is False


def test_mask_phone(spark):
    df = spark.createDataFrame([("13800001111",), ("12",), ("",), (None,), ("+86 13800001111",)], "p string")
    got = [r.m for r in df.select(X.mask_phone("p").alias("m")).collect()]
    assert got == ["1380******", "12******", "******", None, "+86 ******"]


def test_camel_case_keys(spark):
    df = spark.createDataFrame([({"consignee_tel": "1", "id": "2", "out_trade_no": "3",
                                  "coupon_reduce_amount": None},)], "m map<string,string>")
    m = df.select(X.camel_case_keys("m").alias("m")).first().m
    assert m == {"consigneeTel": "1", "id": "2", "outTradeNo": "3", "couponReduceAmount": None}


def test_decimal_text_and_money(spark):
    df = spark.createDataFrame([("12.50",), (" -3 ",), ("NaN",), ("",), (None,), ("1e3",), ("99999999999.999",)],
                               "v string")
    got = [r.d for r in df.select(N.decimal_double("v").alias("d")).collect()]
    assert got == [12.5, -3.0, None, None, None, None, 99999999999.999]
    total = df.agg(N.money_sum("v").alias("s")).first().s
    assert total == round(12.5 - 3 + 99999999999.999, 2)


def test_percent_rounding(spark):
    df = spark.createDataFrame([(1, 3), (1, 16), (23, 80), (0, 0), (5, 0)], "n long, t long")
    got = [r.p for r in df.select(N.percent("n", "t").alias("p")).collect()]
    assert got == [33.3, 6.3, 28.8, 0.0, 0.0]


def test_tokenizer(spark):
    df = spark.createDataFrame([("小米Play 4GB+64GB 手机",), ("Qubi Play 4GB+64GB 手机",), (None,),
                                ("RICE cooker  电饭煲!!",)], "s string")
    plain = [r.t for r in df.select(X.tokenize("s", []).alias("t")).collect()]
    assert plain[0] == ["小", "米", "play", "4gb", "64gb", "手", "机"]
    assert plain[2] == []
    custom = [r.t for r in df.select(X.tokenize("s", [" 手机 ", "手机", "Rice Cooker", "电饭"]).alias("t")).collect()]
    assert custom[0] == ["小", "米", "play", "4gb", "64gb", "手机"]
    assert custom[1] == ["qubi", "play", "4gb", "64gb", "手机"]
    assert custom[3] == ["rice cooker", "电饭", "煲"]


def test_keyword_match_whole_tokens(spark):
    rows = spark.createDataFrame([("WIDGET red",), ("red bolt",), ("tired widgets",), ("Red Widget",)], "sku_name string")
    no_words = spark.createDataFrame([], "word string")
    with_tokens = SR.with_tokens(rows, no_words)
    q = SR.keyword_tokens(no_words, "red widget")
    assert sorted(r.sku_name for r in SR.hits(with_tokens, q).collect()) == ["Red Widget", "WIDGET red"]
    assert SR.hits(with_tokens, SR.keyword_tokens(no_words, "  ")).count() == 0


def test_shares_with_no_hits_and_null_genders(spark):
    empty = spark.createDataFrame([], "user_gender string, user_age int")
    assert [tuple(r) for r in SR.gender_share(empty).collect()] == [(1, "M", 0.0), (2, "F", 0.0)]
    some = spark.createDataFrame([("M", 19), ("M", 20), (None, 30), ("m", 31), ("F", None)],
                                 "user_gender string, user_age int")
    assert [r.share for r in SR.gender_share(some).collect()] == [40.0, 20.0]
    assert [(r.band, r.share) for r in SR.age_band_share(some).collect()] == \
        [("under_20", 20.0), ("20_to_30", 40.0), ("over_30", 20.0)]


def test_facet_ties_by_value_in_its_own_type(spark):
    rows = spark.createDataFrame([("b", "9"), ("a", "10"), ("b", "10"), ("a", "9"), ("c", None)],
                                 "sku_tm_id string, user_age string")
    assert [tuple(r) for r in SR.facet(rows, "user_age", 1).collect()] == [(1, "9", 2)]
    assert [tuple(r) for r in SR.facet(rows, "sku_tm_id", 2).collect()] == [(1, "a", 2), (2, "b", 2)]
    with pytest.raises(ValueError):
        SR.facet(rows, "nope", 1)
    with pytest.raises(ValueError):
        SR.facet(rows, "user_age", 0)


def test_page_bounds(spark):
    hits = spark.createDataFrame([(float(s), str(i), "1") for i, s in enumerate([5, 4, 3, 2, 1])],
                                 "score double, user_id string, sku_id string")
    sizes = [SR.page(hits, p, 2).count() for p in (1, 2, 3, 4)]
    assert sizes == [2, 2, 1, 0]
    positions = [r.position for p in (1, 2, 3) for r in SR.page(hits, p, 2).orderBy("position").collect()]
    assert positions == [1, 2, 3, 4, 5]
    for bad in [(0, 2), (1, 0), (-1, 5)]:
        with pytest.raises(ValueError):
            SR.page(hits, *bad)


def test_image_map_last_value_wins(spark):
    df = spark.createDataFrame([([("id", "1"), ("a", "x"), ("a", "y"), (None, "z"), ("b", None)],)],
                               "p array<struct<name:string,value:string>>")
    assert df.select(CL.image_map("p").alias("m")).first().m == {"id": "1", "a": "y", "b": None}


def _entries(spark, rows):
    def pairs(d):
        return None if d is None else [(k, v) for k, v in d.items()]
    data = [(seq, "f", seq, dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=seq), et, "db", table, op,
             [(pairs(b), pairs(a)) for b, a in images]) for seq, et, table, op, images in rows]
    return spark.createDataFrame(data, S.CHANGE_ENTRIES_SCHEMA)


def test_changelog_keeps_order_inserts_only(spark):
    entries = _entries(spark, [
        (1, "ROWDATA", "order_info", "INSERT", [(None, {"id": "1"}), (None, {"id": "2"})]),
        (2, "ROWDATA", "order_info", "UPDATE", [({"id": "1"}, {"id": "1", "order_status": "1002"})]),
        (3, "ROWDATA", "user_info", "INSERT", [(None, {"id": "9"})]),
        (4, "TRANSACTIONEND", None, None, []),
    ])
    rows = CL.insert_images(entries).orderBy("entry_seq", "row_index").collect()
    assert [(r.entry_seq, r.row_index, r.image["id"]) for r in rows] == [(1, 0, "1"), (1, 1, "2")]


def test_current_state_applies_changes_in_order(spark):
    entries = _entries(spark, [
        (1, "ROWDATA", "order_info", "INSERT", [(None, {"id": "1", "order_status": "1001", "total_amount": "5"})]),
        (2, "ROWDATA", "order_info", "INSERT", [(None, {"id": "1", "order_status": "replayed"})]),
        (3, "ROWDATA", "order_info", "UPDATE", [({"id": "1"}, {"id": "1", "order_status": "1002"})]),
        (4, "ROWDATA", "order_info", "INSERT", [(None, {"id": "2", "order_status": "1001"})]),
        (5, "ROWDATA", "order_info", "DELETE", [({"id": "2"}, None)]),
        (6, "ROWDATA", "order_info", "UPDATE", [({"id": "3"}, {"id": "3", "order_status": "1004"})]),
        (7, "ROWDATA", "order_info", "DELETE", [({"id": "4"}, None)]),
        (8, "ROWDATA", "order_info", "INSERT", [(None, {"id": "4", "order_status": "new"})]),
        (9, "ROWDATA", "order_info", "INSERT", [(None, {"id": "4", "order_status": "again"})]),
    ])
    got = {r.id: (r.order_status, r.last_entry_seq)
           for r in O.current_order_table(O.current_state(entries)).collect()}
    assert got == {"1": ("1002", 3), "3": ("1004", 6), "4": ("new", 8)}


def test_device_days_pick_earliest_then_offset(spark):
    t = dt.datetime(2024, 1, 1, 23, 59, tzinfo=UTC)
    df = spark.createDataFrame([(5, t, "a", "x"), (3, t, "a", "y"), (9, t + dt.timedelta(minutes=1), "a", "z"),
                                (1, t + dt.timedelta(minutes=5), "a", "w")],
                               "log_offset long, arrival_time timestamp, mid string, ch string")
    rows = A.device_days(df, carry=["ch"]).orderBy("log_date").collect()
    assert [(r.log_date, r.ch, r.log_offset) for r in rows] == [("2024-01-01", "y", 3), ("2024-01-02", "z", 9)]


def test_running_max_blocks_agree_with_small_blocks(spark):
    from marketpulse.operators import ordering
    data = [(i, (i * 37) % 11) for i in range(60)]
    df = spark.createDataFrame(data, "pos long, v long")
    a = {r.pos: r.m for r in ordering.prior_running_max(df, "pos", "v", "m", block_size=7).collect()}
    best, expect = None, {}
    for pos, v in data:
        expect[pos] = best
        best = v if best is None else max(best, v)
    assert a == expect


def test_positions_are_consecutive(spark):
    from marketpulse.operators import ordering
    df = spark.range(0, 500, numPartitions=7).select((F.col("id") % 13).alias("k"), F.col("id"))
    out = ordering.positions(df.repartition(5), [F.asc("k"), F.asc("id")]).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 501))
    assert [(r.k, r.id) for r in out] == sorted((r.k, r.id) for r in out)


def test_prefilter_keeps_escaped_type(spark):
    bodies = ['{"type":"\\u0073tartup","mid":"a"}', '{"type":"ev\\u0065nt","mid":"b"}', '{"type":"startup","mid":"c"}',
              '{"type":"event"}']
    logs = _logs(spark, bodies)
    assert sorted(r.mid for r in L.startups(logs).collect()) == ["a", "c"]
    assert sorted(r.log_offset for r in L.events(logs).collect()) == [1, 3]


def test_seen_set_append_and_merge(spark, tmp_path):
    from marketpulse.plans import activity as P
    table = str(tmp_path / "device_days")
    first = _logs(spark, ['{"type":"startup","mid":"a"}', '{"type":"startup","mid":"b"}', '{"type":"event","mid":"c"}'])
    assert sorted(r.mid for r in P.append_device_days(spark, first, table).collect()) == ["a", "b"]
    again = _logs(spark, ['{"type":"startup","mid":"b"}', '{"type":"startup","mid":"d"}'],
                  start=dt.datetime(2024, 1, 1, 11, tzinfo=UTC))
    assert [r.mid for r in P.append_device_days(spark, again, table).collect()] == ["d"]
    assert P.append_device_days(spark, again, table).count() == 0
    stored = spark.read.schema(P.DEVICE_DAY_KEYS).parquet(table)
    assert sorted(r.mid for r in stored.collect()) == ["a", "b", "d"]
    seen = stored.select("log_date", "mid")
    merged = A.merge_seen(seen, spark.createDataFrame([("2024-01-01", "a"), ("2024-01-02", "a")], "log_date string, mid string"))
    assert merged.count() == 4


def test_logs_from_messages_shape(spark):
    msgs = spark.createDataFrame([(3, 5, dt.datetime(2024, 1, 1, tzinfo=UTC), "logs", bytearray(b'{"type":"event"}'))],
                                 "partition int, offset long, timestamp timestamp, topic string, value binary")
    row = S.logs_from_messages(msgs).first()
    assert (row.log_offset, row.collector, row.body) == ((3 << 40) + 5, "logs", '{"type":"event"}')


def test_percent_matches_the_formula_on_many_pairs(spark):
    import math
    pairs = [(n, t) for t in range(0, 60) for n in range(0, t + 1)]
    df = spark.createDataFrame(pairs, "n long, t long")
    got = [r.p for r in df.select(N.percent("n", "t").alias("p")).collect()]
    want = [0.0 if t == 0 else math.floor(1000.0 * n / t + 0.5) / 10.0 for n, t in pairs]
    assert got == want


def test_field_counts_compare_offsets_not_logs(spark, capsys):
    day = dt.datetime(2024, 6, 1, 12, tzinfo=dt.timezone.utc)
    # Made-up logs; the first one was delivered three times, the last is deliberately cut short.
    bodies = [(1, '{"type":"event","a":1}')] * 3 + [(2, '{"type":"event","a":"x"}'), (3, '{"type":"event"}'), (4, '{"a":')]
    logs = spark.createDataFrame([(offset, day, body) for offset, body in bodies], "log_offset long, arrival_time timestamp, body string")
    counted = L.field_counts(logs)
    assert sorted((row.field, row.json_type, row.logs, round(row.share, 3)) for row in counted.collect()) == [
        ("a", "number", 1, 0.333), ("a", "string", 1, 0.333), ("type", "string", 3, 1.0)]
    counted.explain()
    assert "first(fields" not in capsys.readouterr().out
