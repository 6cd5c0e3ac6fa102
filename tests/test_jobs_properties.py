"""Jobs without a SQL statement of their result, checked against brute force or their laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from loadsmith.plans import copy_files, load_audit, readings_segments, tpch_loads
from loadsmith.session import read_table
from tests.brute import  segment
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(sf_mid):
    return duck(sf_mid)


def test_segment_counts_match_published_split(spark, sf_mid):
    got = {r["seg_id"]: r["rows"] for r in tpch_loads.orders_segment_counts(spark, sf_mid).collect()}
    assert got == {0: 2484, 1: 2484, 2: 2512, 3: 2512, 4: 2504, 5: 2504}


def test_minimum_slice_published_values(spark, sf_mid):
    rows = {r["o_orderstatus"]: r for r in tpch_loads.orders_minimum_slice(spark, sf_mid).collect()}
    assert rows["F"]["orders"] == 4933 and str(rows["F"]["total_price"]) == "1233170551.74"


def test_lineitem_composite_segments_brute(spark, sf_mid, con):
    got = {r["seg_id"]: r["rows"] for r in tpch_loads.lineitem_composite_segments(spark, sf_mid).collect()}
    want: dict[int, int] = {}
    for k, ln, n in con.execute("SELECT l_orderkey, l_linenumber, count(*) FROM lineitem GROUP BY ALL").fetchall():
        s = segment(f"{k}{'' if ln is None else ln}", 8)
        want[s] = want.get(s, 0) + n
    assert got == want


def test_repartition_puts_segment_i_in_partition_i(spark, sf_mid):
    rows = readings_segments.segment_repartition(spark, sf_mid).collect()
    assert len(rows) == 6
    assert all(r["segments"] == 1 and r["seg_id"] == r["partition_id"] for r in rows if r["rows"])


def test_salted_split_law(spark, sf_mid, con):
    rows = readings_segments.segment_salted_split(spark, sf_mid).collect()
    total = con.execute("SELECT count(*) FROM readings").fetchall()[0][0]
    cap = math.ceil(total / 12)
    assert sum(r["rows"] for r in rows) == total
    for r in rows:
        assert r["slices"] == max(1, math.ceil(r["rows"] / cap))
        assert r["max_slice_rows"] == math.ceil(r["rows"] / r["slices"])


def test_task_balancing_is_greedy(spark, sf_mid, con):
    rows = readings_segments.segment_task_balancing(spark, sf_mid).collect()
    sizes = {r["seg_id"]: r["rows"] for r in rows}
    load = [0, 0, 0]
    for s in sorted(range(16), key=lambda s: (-sizes.get(s, 0), s)):
        t = min(range(3), key=lambda t: (load[t], t))
        load[t] += sizes.get(s, 0)
        assert {r["seg_id"]: r["task_id"] for r in rows}[s] == t
    assert sum(sizes.values()) == con.execute("SELECT count(*) FROM readings").fetchall()[0][0]


def test_approx_devices_within_five_percent(spark, sf_mid, con):
    rows = readings_segments.approx_devices_per_segment(spark, sf_mid).collect()
    exact: dict[int, set] = {}
    for (dev,) in con.execute("SELECT device_id FROM readings").fetchall():
        exact.setdefault(segment(None if dev is None else str(dev), 6), set()).add(dev)
    for r in rows:
        true = len({d for d in exact[r["seg_id"]] if d is not None})
        assert abs(r["approx_devices"] - true) <= 0.05 * true


def test_task_seconds_model_beats_median(spark, sf_mid):
    rows = load_audit.task_seconds_model(spark, sf_mid).collect()
    secs = sorted(r["seconds"] for r in rows)
    m = len(secs)
    median = secs[m // 2] if m % 2 else (secs[m // 2 - 1] + secs[m // 2]) / 2
    mae_model = sum(abs(r["predicted_seconds"] - r["seconds"]) for r in rows) / m
    mae_median = sum(abs(median - s) for s in secs) / m
    assert all(r["predicted_seconds"] >= 0 for r in rows)
    assert mae_model <= mae_median + 1e-9


def test_documents_round_trip_exactly(spark, sf_mid):
    back = copy_files.documents_copy_roundtrip(spark, sf_mid)
    src = read_table(spark, sf_mid, "documents")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_ordered_load_positions(spark, sf_mid):
    rows = sorted(copy_files.readings_ordered_load(spark, sf_mid).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["read_ts"] is not None, r["read_ts"], r["reading_id"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2]))
