"""Rule boundaries on reports built here: on the limit passes, just past it fires."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from noonguard.catalog import FIELDS, MEASURE_FIELDS
from noonguard.config import RunSettings, Thresholds
from noonguard.operators.rules import evaluate
from noonguard.operators.validation import LINEAGE
from noonguard.operators.vessels import attach_capacities

AS_OF = dt.date(2025, 12, 30)

# A clean sea report: every rule passes.
CLEAN = dict(
    time_since_last=24.0, steaming_time=24.0, speed_over_ground=15.0, distance_over_ground=360.0,
    calculated_slip=0.05, me_load=0.6, sfoc=190.0, torque_power=20000.0, total_dg_power=1000.0,
    dg1_hours=24.0, dg2_hours=None, dg3_hours=None, dg4_hours=None,
    dg1_power=1000.0, dg2_power=None, dg3_power=None, dg4_power=None,
    dg_cons_24h=5.0, boiler_cons_24h=1.0, total_consumption_24h=100.0, fw_produced=20.0,
    fw_consumed=5.0, sludge_produced=0.5, sludge_incinerated=0.5, rob_mgo=200.0, reefer_load=300.0,
    difference_pct=0.02,
)

CAPACITIES = [
    (1, "ALPHA", [4000.0, 4000.0, 4000.0, 4000.0], 1.0),
    (2, "BRAVO", [3000.0, 3000.0, 3000.0, None], 1.0),
    (4, "DELTA LONG NA...", [2900.0, 2900.0, 2900.0, 2900.0], 1.0),
    (5, "ECHO", [None, None, None, None], 1.0),
]

SCHEMA = ", ".join(
    ["file_id bigint", "source_row bigint", "file_name string", "sheet_name string",
     "excel_row bigint", "report_id string", "ship_name string", "vessel_key string", "fleet string",
     "report_type string", "start_gmt timestamp_ntz", "end_gmt timestamp_ntz", "report_date date",
     "state_name string", "is_sea boolean", "wind_force string", "start_gmt_raw string",
     "sludge_incinerated_raw string", "reefer_load_raw string", "baseline_mean double",
     "baseline_count bigint"]
    + [f"{m} double" for m in MEASURE_FIELDS]
    + [f"hdr_{k} string" for k in FIELDS]
)


def report(i, ship="ALPHA", sea=True, start=dt.datetime(2025, 6, 1, 12), baseline=(0.02, 20), **over):
    values = {**CLEAN, **over}
    row = {
        "file_id": 1, "source_row": i, "file_name": "f.xlsx", "sheet_name": "Table", "excel_row": i,
        "report_id": str(i), "ship_name": ship, "vessel_key": (ship or "").upper(), "fleet": "1",
        "report_type": "Noon at Sea" if sea else "Noon in Port", "start_gmt": start, "end_gmt": None,
        "report_date": start.date() if start else None, "state_name": "Sea Passage" if sea else "In Port",
        "is_sea": sea, "wind_force": over.pop("wind_force", None),
        "start_gmt_raw": str(start) if start else over.get("start_gmt_raw"),
        "sludge_incinerated_raw": over.get("sludge_raw", None if values["sludge_incinerated"] is None
                                           else str(values["sludge_incinerated"])),
        "reefer_load_raw": over.get("reefer_raw", None if values["reefer_load"] is None
                                    else str(values["reefer_load"])),
        "baseline_mean": baseline[0], "baseline_count": baseline[1],
    }
    row.update({m: values.get(m) for m in MEASURE_FIELDS})
    row.update({f"hdr_{k}": None for k in FIELDS})
    return row


def fired(spark, rows, settings=None):
    settings = settings or RunSettings(Thresholds.of(), AS_OF)
    df = spark.createDataFrame(rows, SCHEMA)
    caps = spark.createDataFrame(CAPACITIES, "position int, vessel string, dg_mcr array<double>, me_mcr double")
    ev = evaluate(attach_capacities(df, caps), settings, keep=list(LINEAGE))
    out = ev.select("source_row", F.transform("issues", lambda x: x.getField("rule_id")).alias("ids"),
                    "issues", "multiple_dgs_running_count", "multiple_dgs_load_ratio_sum",
                    "multiple_dgs_limit", "multiple_dgs_status").orderBy("source_row").collect()
    return out


def test_clean_report_passes(spark):
    assert fired(spark, [report(1)])[0].ids == []


BOUNDARIES = [
    # (rule, field overrides that pass, overrides that fire)
    ("R04", [dict(steaming_time=8.0, distance_over_ground=120.0)], [dict(steaming_time=7.9, distance_over_ground=118.5)]),
    ("R05", [dict(calculated_slip=-0.07), dict(calculated_slip=0.20)], [dict(calculated_slip=-0.071), dict(calculated_slip=0.201)]),
    ("R06", [dict(me_load=0.10), dict(me_load=1.00)], [dict(me_load=0.0), dict(me_load=1.01), dict(me_load=75.0)]),
    ("R07", [dict(total_dg_power=100.0, dg_cons_24h=1.0), dict(total_dg_power=7000.0, dg_cons_24h=5.0)],
     [dict(total_dg_power=0.0, dg_cons_24h=1.0), dict(total_dg_power=7001.0, dg_cons_24h=5.0)]),
    ("R10", [dict(dg1_hours=24.0)], [dict(dg1_hours=24.5), dict(dg1_hours=25.0, dg3_hours=25.0)]),
    ("R11", [dict(sfoc=0.0), dict(sfoc=160.0), dict(sfoc=280.0)], [dict(sfoc=159.0), dict(sfoc=281.0)]),
    ("R12", [dict(torque_power=0.0), dict(torque_power=3400.0), dict(torque_power=40000.0)],
     [dict(torque_power=3399.0), dict(torque_power=40001.0)]),
    ("R13", [dict(fw_produced=10.0), dict(fw_produced=9.0, steaming_time=20.0, distance_over_ground=300.0)],
     [dict(fw_produced=9.0, steaming_time=20.5, distance_over_ground=307.5)]),
    ("R14", [dict(fw_consumed=10.0)], [dict(fw_consumed=10.1)]),
    ("R15", [dict(sludge_incinerated=-1.0), dict(sludge_incinerated=None, sludge_raw="tbc")],
     [dict(sludge_incinerated=0.0), dict(sludge_incinerated=None, sludge_raw=None),
      dict(sludge_incinerated=None, sludge_raw=" ")]),
    ("R16", [dict(sludge_produced=1.4), dict(total_consumption_24h=None)],
     [dict(sludge_produced=1.6), dict(total_consumption_24h=0.0)]),
    ("R18", [dict(rob_mgo=50.0)], [dict(rob_mgo=49.9)]),
    ("R20", [dict(reefer_load=None, reefer_raw=" "), dict(reefer_load=1250.0, reefer_raw="1,250")],
     [dict(reefer_load=None, reefer_raw="tbc")]),
    ("R22", [dict(distance_over_ground=343.0), dict(distance_over_ground=377.0), dict(speed_over_ground=0.0)],
     [dict(distance_over_ground=341.0), dict(distance_over_ground=379.0)]),
    ("R23", [dict(boiler_cons_24h=5.0)], [dict(boiler_cons_24h=5.1)]),
    ("R24A", [dict(dg_cons_24h=13.0, total_dg_power=7000.0)], [dict(dg_cons_24h=13.1, total_dg_power=7000.0)]),
    ("R24B", [dict(dg_cons_24h=7.2)], [dict(dg_cons_24h=7.3)]),
    ("R24C", [dict(dg_cons_24h=1.0)], [dict(dg_cons_24h=0.9), dict(dg_cons_24h=0.0)]),
]


@pytest.mark.parametrize("rule,passing,firing", BOUNDARIES, ids=[b[0] for b in BOUNDARIES])
def test_rule_boundaries(spark, rule, passing, firing):
    rows = [report(i, **o) for i, o in enumerate(passing + firing)]
    got = fired(spark, rows)
    for r in got[: len(passing)]:
        assert rule not in r.ids, (rule, passing[r.source_row])
    for r in got[len(passing):]:
        assert rule in r.ids, (rule, firing[r.source_row - len(passing)])


def test_sea_rules_skip_port_rows(spark):
    rows = [report(1, sea=False, steaming_time=1.0, calculated_slip=0.5, fw_consumed=20.0, dg_cons_24h=0.5)]
    ids = fired(spark, rows)[0].ids
    assert not {"R04", "R05", "R14", "R24C"} & set(ids)


def test_date_rule(spark):
    rows = [report(1, start=dt.datetime(2025, 12, 31)), report(2, start=dt.datetime(2025, 12, 31, 0, 1)),
            report(3, start=None)]
    got = fired(spark, rows)
    assert "R02" not in got[0].ids and "R02" in got[1].ids and "R02" in got[2].ids
    r02 = [f for f in got[1].issues if f.rule_id == "R02"][0]
    assert r02.expected == "Valid date <= 2025-12-31"


def test_consumption_outlier_needs_twenty_values(spark):
    rows = [report(1, difference_pct=0.9, baseline=(0.02, 19)), report(2, difference_pct=0.9, baseline=(0.02, 20)),
            report(3, difference_pct=0.0, baseline=(0.02, 20))]
    got = fired(spark, rows)
    assert "R21" not in got[0].ids and "R21" in got[1].ids and "R21" not in got[2].ids


def test_texts(spark):
    got = fired(spark, [report(1, dg_cons_24h=7.3), report(2, dg1_hours=25.0, dg3_hours=25.0)])
    r24b = [f for f in got[0].issues if f.rule_id == "R24B"][0]
    assert r24b.expected == "<= load-based expected + 2.0 MT (7.28)"
    r10 = [f for f in got[1].issues if f.rule_id == "R10"][0]
    assert r10.value_text == "dg1_hours; dg3_hours"
    assert r10.expected == "Each DG running hours <= 24.0"
    assert r10.columns == "time_since_last, dg1_hours, dg2_hours, dg3_hours, dg4_hours"


GENERATOR_CASES = [
    # ship, powers, running, load sum, limit, fires
    ("ALPHA", (1000.0, 1000.0, 0.0, None), 2, 0.5, 0.7, True),
    ("ALPHA", (1500.0, 1500.0, 0.0, 0.0), 2, 0.75, 0.7, False),
    ("ALPHA", (2000.0, 10.0, 0.0, 0.0), 1, 0.5025, 0.0, False),
    ("DELTA LONG NAME", (725.0, 725.0, 0.0, 0.0), 2, 0.5, 0.7, True),
    ("BRAVO", (750.0, 750.0, 0.0, 700.0), 3, 0.5, 1.4, False),
    ("ECHO", (500.0, 500.0, 0.0, 0.0), 2, 0.0, 0.7, False),
    ("ALPHA", (None, None, None, None), None, None, None, False),
    ("UNKNOWN", (500.0, 500.0, 0.0, 0.0), None, None, None, False),
]


def test_multiple_generators(spark):
    rows = [report(i, ship=s, dg1_power=p[0], dg2_power=p[1], dg3_power=p[2], dg4_power=p[3],
                   total_dg_power=1500.0, dg_cons_24h=5.0)
            for i, (s, p, *_rest) in enumerate(GENERATOR_CASES)]
    got = fired(spark, rows)
    for (ship, _p, running, load, limit, fires), r in zip(GENERATOR_CASES, got):
        assert r.multiple_dgs_running_count == running, ship
        if load is None:
            assert r.multiple_dgs_load_ratio_sum is None
        else:
            assert r.multiple_dgs_load_ratio_sum == pytest.approx(load)
            assert r.multiple_dgs_limit == pytest.approx(limit)
        assert ("R25" in r.ids) == fires, (ship, _p)
    assert got[-1].multiple_dgs_status == "No fixed AE/DG MCR found for vessel: UNKNOWN"
    assert got[-2].multiple_dgs_status == ""
