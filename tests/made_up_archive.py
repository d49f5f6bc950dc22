"""A made-up archive of six reports in two files, for expected results that can be written out.

Each report's faults are those that its comment names; nothing else is filled in.
"""

import datetime as dt

from noonguard.sources.tables import SCHEMAS

DAY_1, DAY_2 = "2025-06-01 12:00:00", "2025-06-02 12:00"

REPORTS = [
    # (file_id, source_row, fields)
    (1, 2, dict(report_id="11", ship_name="Alba", fleet="1", start_gmt=DAY_1, state_name="Port", difference_pct="0.1")),
    # Little gas oil (R18) and a busy boiler (R23).
    (1, 4, dict(report_id="12", ship_name=" Alba ", fleet="Fleet 1", start_gmt=DAY_2, state_name="Port",
                rob_mgo="49", boiler_cons_24h="6", difference_pct="20%")),
    # No readable start (R02).
    (1, 5, dict(report_id="13", ship_name="Brio", fleet="2.0", start_gmt="soon", state_name="Port", difference_pct="0")),
    # At sea without an amount of sludge burnt (R15).
    (1, 6, dict(report_id="14", ship_name="Alba", fleet="1", start_gmt=DAY_1, state_name="Sea Passage")),
    # Text for the reefer load (R20).
    (2, 2, dict(report_id="21", ship_name="Brio", fleet="2", start_gmt=DAY_2, state_name="Port", reefer_load="tbc")),
    # Little gas oil (R18).
    (2, 3, dict(report_id="22", ship_name="Brio", fleet="2", start_gmt=DAY_2, state_name="Port", rob_mgo="10")),
]

FILES = [
    (1, "a.xlsx", "Table", 10, "aa", b"PK", dt.datetime(2024, 6, 3), "upload"),
    (2, "b.xlsx", "Query1", 20, "bb", b"PK", dt.datetime(2025, 6, 4), "upload"),
    (3, "b.xlsx", None, 5, "cc", b"<html>", dt.datetime(2025, 6, 3), "download"),
]
HEADERS = [(1, 0, "Ship Name"), (1, 1, "ROB MGO"), (2, 0, "Ship Name")]
ALIASES = [("ship_name", 1, "Ship Name"), ("rob_mgo", 1, "ROB MGO"), ("rob_mgo", 2, "MGO"), ("boiler_cons_24h", 1, "Boiler")]
VESSELS = [(1, "ALBA", [1000.0, 1000.0, None, None], 9000.0)]
PROFILES = [("strict", "mgo_rob_min_mt", 40.0)]


def write_archive(spark, path):
    fields = [column.split()[0] for column in SCHEMAS["noon_reports"].split(", ")]
    reports = [tuple(({"file_id": i, "source_row": row} | values).get(f) for f in fields) for i, row, values in REPORTS]
    tables = {"report_files": FILES, "sheet_headers": HEADERS, "noon_reports": reports, "field_aliases": ALIASES,
              "vessel_capacities": VESSELS, "threshold_profiles": PROFILES}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{path}/{name}.parquet")
