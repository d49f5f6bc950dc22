"""Static vocabulary of the noon-report checks: canonical fields and the rule catalog.

A *canonical field* is one of the 35 report columns every workbook is bound to, whatever its
headers say. A *rule* is one of the 21 data-quality checks. Both lists are small, fixed and
shipped with the code; everything that grows with the data lives in DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 35 canonical report fields, in the order the report tables list them.
FIELDS: tuple[str, ...] = (
    "report_id", "ship_name", "fleet", "report_type", "start_gmt", "end_gmt",
    "time_since_last", "state_name", "steaming_time", "calculated_slip", "wind_force",
    "me_load", "total_dg_power",
    "dg1_hours", "dg2_hours", "dg3_hours", "dg4_hours",
    "dg1_power", "dg2_power", "dg3_power", "dg4_power",
    "sfoc", "torque_power", "fw_produced", "fw_consumed", "sludge_incinerated",
    "sludge_produced", "total_consumption_24h", "rob_mgo", "reefer_load", "difference_pct",
    "distance_over_ground", "speed_over_ground", "boiler_cons_24h", "dg_cons_24h",
)

# Fields carried as text; the two GMT timestamps are parsed separately.
TEXT_FIELDS: tuple[str, ...] = (
    "report_id", "ship_name", "fleet", "report_type", "state_name", "wind_force",
)
TIMESTAMP_FIELDS: tuple[str, ...] = ("start_gmt", "end_gmt")

# The 27 measures parsed into doubles (durations in hours, fractions, kW, MT, cbm, kn, nm).
MEASURE_FIELDS: tuple[str, ...] = tuple(
    f for f in FIELDS if f not in TEXT_FIELDS and f not in TIMESTAMP_FIELDS
)

DG_SLOTS: tuple[int, ...] = (1, 2, 3, 4)


@dataclass(frozen=True)
class Rule:
    """One check: identity, severity, whether it applies to sea reports only, and its inputs.

    ``inputs`` are the canonical fields the finding's ``columns`` text names, in order.
    """

    rule_id: str
    issue_type: str
    severity: str
    description: str
    sea_only: bool
    inputs: tuple[str, ...]

    @property
    def column_suffix(self) -> str:
        return self.rule_id.lower()

    @property
    def required_keys(self) -> tuple[str, ...]:
        """Fields a file must bind for the rule to be meaningful (advisory only)."""
        keys = tuple(k for k in self.inputs if k != "wind_force")
        if self.sea_only:
            keys = keys + ("report_type", "state_name")
        return keys


# The rule catalog in its display order: id, issue type, severity, description, sea-only, inputs.
RULES: tuple[Rule, ...] = (
    Rule("R02", "Date", "High",
         "The start time must be readable and lie no later than the day after the review date.",
         False, ("start_gmt",)),
    Rule("R04", "Low Steaming", "Medium",
         "At sea: fewer hours under way since the last report than expected.",
         True, ("steaming_time",)),
    Rule("R05", "Slip", "Medium",
         "At sea: propeller slip beyond its plausible limits.",
         True, ("calculated_slip", "wind_force")),
    Rule("R06", "MCR/ME Load", "Medium",
         "At sea: main engine load beyond its plausible share of the rating.",
         True, ("me_load",)),
    Rule("R07", "Electric Load", "Medium",
         "The generators' total power is implausibly small or large.",
         False, ("total_dg_power",)),
    Rule("R10", "DG Hours", "High",
         "A generator ran for longer than the time that the report covers.",
         False, ("time_since_last", "dg1_hours", "dg2_hours", "dg3_hours", "dg4_hours")),
    Rule("R11", "SFOC", "Medium",
         "At sea: fuel use per kilowatt-hour beyond its plausible limits, zero aside.",
         True, ("sfoc",)),
    Rule("R12", "Power from Torque Meter", "Medium",
         "At sea: shaft power by torque meter beyond its plausible limits, zero aside.",
         True, ("torque_power",)),
    Rule("R13", "Low FW Production", "Medium",
         "At sea: little fresh water made although the vessel steamed for most of the day.",
         True, ("fw_produced", "steaming_time")),
    Rule("R14", "High FW Consumption", "Medium",
         "At sea: more fresh water used than expected.",
         True, ("fw_consumed",)),
    Rule("R15", "Sludge Incinerated", "Low",
         "At sea: no amount of sludge burnt or evaporated was given.",
         True, ("sludge_incinerated",)),
    Rule("R16", "Excessive Sludge", "Medium",
         "At sea: more sludge than the fuel burnt explains.",
         True, ("sludge_produced", "total_consumption_24h")),
    Rule("R18", "Low MGO ROB", "Medium",
         "Less marine gas oil on board than the reserve.",
         False, ("rob_mgo",)),
    Rule("R20", "Reefer Load", "Low",
         "The reefer load holds text where a number belongs.",
         False, ("reefer_load",)),
    Rule("R21", "Consumption % Outlier", "Medium",
         "At sea: the consumption difference is far from the average of its file.",
         True, ("difference_pct",)),
    Rule("R22", "Distance vs Speed*Time", "Medium",
         "At sea: distance made good does not fit speed and hours under way.",
         True, ("distance_over_ground", "steaming_time", "speed_over_ground")),
    Rule("R23", "Boiler Cons", "Medium",
         "The boiler burnt more in a day than expected.",
         False, ("boiler_cons_24h",)),
    Rule("R24A", "DG Cons >13", "Medium",
         "The generators burnt more in a day than they ever should.",
         False, ("dg_cons_24h",)),
    Rule("R24B", "High DG Cons vs Load", "Medium",
         "The generators burnt more in a day than their power explains.",
         False, ("dg_cons_24h", "total_dg_power")),
    Rule("R24C", "DG Cons <1", "Medium",
         "At sea: the generators burnt less in a day than any voyage needs.",
         True, ("dg_cons_24h",)),
    Rule("R25", "Multiple DGs", "Medium",
         "Several generators shared a load that fewer could carry, by the vessel's ratings.",
         False, ("ship_name", "dg1_power", "dg2_power", "dg3_power", "dg4_power")),
)

RULES_BY_ID: dict[str, Rule] = {r.rule_id: r for r in RULES}


def rule_meta(rule_id: str) -> tuple[str, str]:
    """Issue type and severity of a rule id; an unknown id falls back to ``(id, Medium)``."""
    rule = RULES_BY_ID.get(rule_id)
    return (rule.issue_type, rule.severity) if rule else (rule_id, "Medium")


def rule_catalog(spark):
    """The rule catalog as a small DataFrame (rule_id, issue_type, severity, description)."""
    return spark.createDataFrame(
        [(r.rule_id, r.issue_type, r.severity, r.description) for r in RULES],
        "rule_id string, issue_type string, severity string, description string",
    )
