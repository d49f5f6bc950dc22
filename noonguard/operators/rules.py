"""The 21 checks, evaluated in one projection per report.

Each check yields either null or a finding struct (rule_id, issue_type, severity, message,
value_text, value_num, expected, columns). A report's findings are the non-null structs in
catalog order, kept as an ``issues`` array on the report row: findings are that array
exploded, and every count (per report, day, vessel or rule) aggregates it directly, so no
findings-to-reports join is ever needed.

Inputs per row: the clean report columns, ``hdr_<field>`` (the header bound to each field in
the report's file, null if none; ``evaluate`` also takes them packed in one struct ``headers``),
``baseline_mean`` / ``baseline_count`` of the file, and ``capacity_position`` / ``dg_mcr`` of the
vessel. Comparisons are strict, so a value on a limit passes, and a null operand never fires unless a
rule says otherwise.

The checks are written as Spark SQL text and applied with ``selectExpr``: the whole rule set
is parsed on the JVM in one call instead of thousands of ``Column`` round trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..catalog import DG_SLOTS, RULES, RULES_BY_ID, Rule
from ..config import RunSettings
from ..functions.sqltext import blank, fixed, num, pct, quote, shortest_decimal

FINDING_FIELDS = (
    "rule_id", "issue_type", "severity", "message", "value_text", "value_num", "expected", "columns"
)

GENERATOR_COLUMNS = (
    "multiple_dgs_running_count", "multiple_dgs_load_ratio_sum", "multiple_dgs_limit",
    "multiple_dgs_status",
)


#: Struct of the ``hdr_<field>`` columns: one value to move with each report instead of 35.
PACKED_HEADERS = "headers"


def _py_pct(v: float) -> str:
    return f"{float(v):.1%}"


def _py_fixed(v: float, decimals: int) -> str:
    return f"{float(v):.{decimals}f}"


def bound_header(key: str) -> str:
    """The header bound to ``key`` in the row's file, or the key itself when none binds."""
    return f"coalesce(hdr_{key}, {quote(key)})"


def columns_text(rule: Rule) -> str:
    return "concat_ws(', ', " + ", ".join(bound_header(k) for k in rule.inputs) + ")"


def _finding(rule: Rule, message: str, expected: str, value_num: str | None = None,
             value_text: str | None = None) -> str:
    return (
        "named_struct("
        f"'rule_id', {quote(rule.rule_id)}, 'issue_type', {quote(rule.issue_type)}, "
        f"'severity', {quote(rule.severity)}, 'message', {message}, "
        f"'value_text', {value_text or 'CAST(NULL AS STRING)'}, "
        f"'value_num', {value_num or 'CAST(NULL AS DOUBLE)'}, "
        f"'expected', {expected}, 'columns', {columns_text(rule)})"
    )


def _when(cond: str, finding: str) -> str:
    return f"CASE WHEN {cond} THEN {finding} END"


def _outside(x: str, lo: float, hi: float) -> str:
    return f"({x} < {num(lo)} OR {x} > {num(hi)})"


def generator_stages(settings: RunSettings) -> tuple[list[str], list[str]]:
    """Two projections computing the generator diagnostics and the inputs of R25.

    A slot runs when its power (null counting 0) exceeds the running threshold. The load sum
    adds power/rating over every slot with a positive rating, running or not, left to right.
    Unknown vessels and reports with no generator power give nulls and a status text.
    """
    t = settings.thresholds
    thr = num(t["dg_power_running_threshold_kw"])
    factor = num(t["dg_optimization_load_factor"])
    first = ["*", "(capacity_position IS NOT NULL AND coalesce(size(dg_mcr) > 0, false)) AS _matched"]
    for k in DG_SLOTS:
        first += [
            f"coalesce(size(dg_mcr) >= {k}, false) AS _z{k}",
            f"coalesce(dg{k}_power, 0.0D) AS _p{k}",
            f"get(dg_mcr, {k - 1}) AS _r{k}",
        ]
    runs = {k: f"(_z{k} AND _p{k} > {thr})" for k in DG_SLOTS}
    rated = {k: f"coalesce(_r{k} > 0, false)" for k in DG_SLOTS}
    count = "(" + " + ".join(f"CAST({runs[k]} AS INT)" for k in DG_SLOTS) + ")"
    load = "0.0D"
    for k in DG_SLOTS:
        load = f"({load} + CASE WHEN _z{k} AND {rated[k]} THEN _p{k} / _r{k} ELSE 0.0D END)"
    any_power = "(" + " OR ".join(f"(_z{k} AND dg{k}_power IS NOT NULL)" for k in DG_SLOTS) + ")"
    unrated = "(" + " OR ".join(f"({runs[k]} AND NOT {rated[k]})" for k in DG_SLOTS) + ")"
    limit = f"({factor} * greatest({count} - 1, 0))"
    active = f"(_matched AND {any_power})"
    terms = []
    for k in DG_SLOTS:
        state = f"CASE WHEN {runs[k]} THEN 'running' ELSE 'idle' END"
        terms.append(
            f"CASE WHEN _z{k} AND {rated[k]} THEN concat('DG{k} ', {fixed(f'_p{k}', 0)}, ' of ', "
            f"{fixed(f'_r{k}', 0)}, ' kW = ', {pct(f'_p{k} / _r{k}')}, ' (', {state}, ')') "
            f"WHEN _z{k} AND NOT {runs[k]} THEN concat('DG{k} ', {fixed(f'_p{k}', 0)}, "
            f"' kW (idle, no rating)') END"
        )
    status = (
        f"CASE WHEN NOT _matched THEN concat('No fixed AE/DG MCR found for vessel: ', "
        f"coalesce(ship_name, '')) WHEN NOT {any_power} THEN '' ELSE concat(CAST({count} AS STRING), "
        f"' DG(s) above {_py_fixed(t['dg_power_running_threshold_kw'], 0)} kW; load sum ', "
        f"{pct(load)}, ' against limit ', {pct(limit)}) END"
    )
    second = [
        "*",
        f"CAST(CASE WHEN {active} THEN {count} END AS INT) AS multiple_dgs_running_count",
        f"CASE WHEN {active} THEN {load} END AS multiple_dgs_load_ratio_sum",
        f"CASE WHEN {active} THEN {limit} END AS multiple_dgs_limit",
        f"{status} AS multiple_dgs_status",
        f"coalesce({active} AND {count} > 1 AND NOT {unrated} AND {load} < {factor} * ({count} - 1), "
        "false) AS _dg_fires",
        "concat_ws('; ', " + ", ".join(terms) + ") AS _dg_terms",
    ]
    return first, second


def rule_checks(settings: RunSettings) -> dict[str, str]:
    """SQL of the finding of each rule; a struct when the rule fires, else null."""
    t = settings.thresholds
    r = RULES_BY_ID
    sea = "is_sea"
    limit = settings.date_limit
    tol = float(t["distance_tolerance_pct"])
    band = float(t["difference_pct_avg_band"])
    factor = float(t["sludge_factor_of_total_consumption"])
    buffer = float(t["dg_cons_vs_load_buffer_mt"])
    buffer_label = f"<= load-based expected + {t.text('dg_cons_vs_load_buffer_mt')} MT ("
    load_kg = f"({num(float(t['dg_sfc_g_per_kwh']) * 24)} * total_dg_power / 1000000.0D)"
    expected_distance = "(steaming_time * speed_over_ground)"
    low, high = f"({expected_distance} * {num(1 - tol)})", f"({expected_distance} * {num(1 + tol)})"
    threshold_kw = _py_fixed(t["dg_power_running_threshold_kw"], 0)
    dg_factor = float(t["dg_optimization_load_factor"])
    dg_limit = f"({num(dg_factor)} * (multiple_dgs_running_count - 1))"
    over = [f"dg{k}_hours > time_since_last" for k in DG_SLOTS]

    checks = {
        "R02": _when(
            f"start_gmt IS NULL OR start_gmt > TIMESTAMP_NTZ {quote(limit.isoformat(sep=' '))}",
            _finding(r["R02"], "'Date'", quote(f"Valid date <= {limit.date().isoformat()}"),
                     value_text="coalesce(start_gmt_raw, '')"),
        ),
        "R04": _when(
            f"{sea} AND steaming_time < {num(t['low_steaming_hours'])}",
            _finding(r["R04"], "'Low Steaming time'", quote(f">= {t.text('low_steaming_hours')} hours"),
                     value_num="steaming_time"),
        ),
        "R05": _when(
            f"{sea} AND {_outside('calculated_slip', t['slip_min'], t['slip_max'])}",
            _finding(
                r["R05"],
                f"concat('Slip = ', {pct('calculated_slip')}, CASE WHEN NOT {blank('wind_force')} "
                "THEN concat(', Wind Force = ', wind_force) ELSE '' END)",
                quote(f"{_py_pct(t['slip_min'])} to {_py_pct(t['slip_max'])}"),
                value_num="calculated_slip",
            ),
        ),
        "R06": _when(
            f"{sea} AND {_outside('me_load', t['me_load_min'], t['me_load_max'])}",
            _finding(r["R06"], f"concat('MCR = ', {pct('me_load')})",
                     quote(f"{_py_pct(t['me_load_min'])} to {_py_pct(t['me_load_max'])}"),
                     value_num="me_load"),
        ),
        "R07": _when(
            _outside("total_dg_power", t["electric_load_min_kw"], t["electric_load_max_kw"]),
            _finding(r["R07"], f"concat('Electric Load = ', {fixed('total_dg_power', 0)})",
                     quote(f"{t.text('electric_load_min_kw')} to {t.text('electric_load_max_kw')} kW"),
                     value_num="total_dg_power"),
        ),
        "R10": _when(
            "time_since_last IS NOT NULL AND (" + " OR ".join(f"coalesce({o}, false)" for o in over) + ")",
            _finding(
                r["R10"], quote("a DG's Hours is more then Time since last reporting"),
                f"concat('Each DG running hours <= ', {shortest_decimal('time_since_last', True)})",
                value_text="concat_ws('; ', " + ", ".join(
                    f"CASE WHEN {o} THEN {bound_header(f'dg{k}_hours')} END"
                    for k, o in zip(DG_SLOTS, over)
                ) + ")",
            ),
        ),
        "R11": _when(
            f"{sea} AND sfoc != 0 AND {_outside('sfoc', t['sfoc_min'], t['sfoc_max'])}",
            _finding(r["R11"], f"concat('SFOC = ', {fixed('sfoc', 1)})",
                     quote(f"{t.text('sfoc_min')} to {t.text('sfoc_max')}"), value_num="sfoc"),
        ),
        "R12": _when(
            f"{sea} AND torque_power != 0 AND "
            f"{_outside('torque_power', t['torque_power_min_kw'], t['torque_power_max_kw'])}",
            _finding(r["R12"], f"concat('Torque = ', {fixed('torque_power', 0)})",
                     quote(f"{t.text('torque_power_min_kw')} to {t.text('torque_power_max_kw')} kW"),
                     value_num="torque_power"),
        ),
        "R13": _when(
            f"{sea} AND fw_produced < {num(t['fw_produced_min_cbm'])} "
            f"AND steaming_time > {num(t['low_fw_steaming_hours'])}",
            _finding(r["R13"], "'Low FW production'",
                     quote(f">= {t.text('fw_produced_min_cbm')} cbm when steaming > "
                           f"{t.text('low_fw_steaming_hours')} h"),
                     value_num="fw_produced"),
        ),
        "R14": _when(
            f"{sea} AND fw_consumed > {num(t['fw_consumed_max_cbm'])}",
            _finding(r["R14"], "'High FW Consumption'", quote(f"<= {t.text('fw_consumed_max_cbm')} cbm"),
                     value_num="fw_consumed"),
        ),
        "R15": _when(
            f"{sea} AND ({blank('sludge_incinerated_raw')} OR coalesce(sludge_incinerated = 0, false))",
            _finding(r["R15"], "'Sludge Incinerated = 0'", "'> 0 for sea rows'",
                     value_text="coalesce(sludge_incinerated_raw, '')"),
        ),
        "R16": _when(
            f"{sea} AND sludge_produced > {num(factor)} * total_consumption_24h",
            _finding(r["R16"], "'Excessive Sludge'", quote(f"<= {factor:.3f} * Total Consumption 24H"),
                     value_num="sludge_produced"),
        ),
        "R18": _when(
            f"rob_mgo < {num(t['mgo_rob_min_mt'])}",
            _finding(r["R18"], "'Low MGO ROB'", quote(f">= {t.text('mgo_rob_min_mt')} MT"),
                     value_num="rob_mgo"),
        ),
        "R20": _when(
            f"NOT {blank('reefer_load_raw')} AND reefer_load IS NULL",
            _finding(r["R20"], "'Error in Reefer Load'", "'Numeric when present'",
                     value_text="reefer_load_raw"),
        ),
        "R21": _when(
            f"{sea} AND baseline_count >= {int(t['difference_pct_min_count'])} AND difference_pct != 0 "
            f"AND (difference_pct < baseline_mean - {num(band)} OR difference_pct > baseline_mean + {num(band)})",
            _finding(r["R21"],
                     f"concat('Consumption = ', {pct('difference_pct')}, ', Average = ', {pct('baseline_mean')})",
                     quote(f"Average +/- {_py_pct(band)}"), value_num="difference_pct"),
        ),
        "R22": _when(
            f"{sea} AND distance_over_ground IS NOT NULL AND {expected_distance} != 0 "
            f"AND (distance_over_ground < {low} OR distance_over_ground > {high})",
            _finding(r["R22"], "'St.Time*Speed =/= Distance'",
                     f"concat({fixed(low, 2)}, ' to ', {fixed(high, 2)}, ' nm')",
                     value_num="distance_over_ground"),
        ),
        "R23": _when(
            f"boiler_cons_24h > {num(t['boiler_cons_max_mt'])}",
            _finding(r["R23"], "'Boiler Cons > 5'", quote(f"<= {t.text('boiler_cons_max_mt')} MT"),
                     value_num="boiler_cons_24h"),
        ),
        "R24A": _when(
            f"dg_cons_24h > {num(t['dg_cons_high_mt'])}",
            _finding(r["R24A"], "'DG Cons > 13'", quote(f"<= {t.text('dg_cons_high_mt')} MT"),
                     value_num="dg_cons_24h"),
        ),
        "R24B": _when(
            f"dg_cons_24h - {load_kg} > {num(buffer)}",
            _finding(r["R24B"], "'High DG Cons'",
                     f"concat({quote(buffer_label)}, "
                     f"{fixed(f'{load_kg} + {num(buffer)}', 2)}, ')')",
                     value_num="dg_cons_24h"),
        ),
        "R24C": _when(
            f"{sea} AND dg_cons_24h < {num(t['dg_cons_low_mt'])}",
            _finding(r["R24C"], "'DG Cons < 1'", quote(f">= {t.text('dg_cons_low_mt')} MT"),
                     value_num="dg_cons_24h"),
        ),
        "R25": _when(
            "_dg_fires",
            _finding(
                r["R25"],
                "concat('Multiple DGs check: ', CAST(multiple_dgs_running_count AS STRING), "
                f"' DGs counted running above {threshold_kw} kW; combined relative load = ', "
                f"{pct('multiple_dgs_load_ratio_sum')})",
                f"concat('>= ', {pct(dg_limit)}, ' = {_py_fixed(dg_factor, 2)} x (', "
                "CAST(multiple_dgs_running_count AS STRING), "
                f"' - 1); only DGs above {threshold_kw} kW count as running, so fewer DGs may carry "
                "the load')",
                value_text="_dg_terms",
            ),
        ),
    }
    return checks


def finding_column(rule: Rule) -> str:
    return f"_f_{rule.column_suffix}"


def evaluate_rule(context: DataFrame, settings: RunSettings, rule: Rule, keep: list[str]) -> DataFrame:
    """``keep`` columns and the finding of one check, for the reports that it flags."""
    if rule.rule_id == "R25":
        first, second = generator_stages(settings)
        context = context.selectExpr(*first).selectExpr(*second)
    finding = f"{rule_checks(settings)[rule.rule_id]} AS {finding_column(rule)}"
    return context.selectExpr(*keep, finding).where(f"{finding_column(rule)} IS NOT NULL")


def evaluate(context: DataFrame, settings: RunSettings, keep: list[str]) -> DataFrame:
    """Apply every check to every report row.

    ``context`` holds the report columns plus bound headers, file baseline and vessel
    ratings. The result has the ``keep`` columns, the generator diagnostics and ``issues``,
    the fired findings in catalog order.
    """
    first, second = generator_stages(settings)
    with_gen = context.selectExpr(*first).selectExpr(*second)
    checks = rule_checks(settings)
    if PACKED_HEADERS in context.columns:
        checks = {rule_id: check.replace("hdr_", f"{PACKED_HEADERS}.hdr_") for rule_id, check in checks.items()}
    found = with_gen.selectExpr(
        *keep, *GENERATOR_COLUMNS,
        *[f"{checks[r.rule_id]} AS {finding_column(r)}" for r in RULES],
    )
    columns = ", ".join(finding_column(r) for r in RULES)
    issues = f"CASE WHEN coalesce({columns}) IS NOT NULL THEN filter(array({columns}), x -> x IS NOT NULL) END"
    return found.selectExpr(*keep, *GENERATOR_COLUMNS, f"coalesce({issues}, array()) AS issues")


__all__ = ["evaluate", "evaluate_rule", "finding_column", "rule_checks", "generator_stages"]
