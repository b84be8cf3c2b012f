"""DuckDB reference queries for the monthly jobs, preset reports and contract reviews."""

from offblock.operators import legs_sql as sql
from offblock.operators.legs_sql import count_where, build_statement

_AIRCRAFT_COLUMNS = (
    "id, transport_a, transport_d, flt_type_a, flt_type_d, reg, model, mtow, stand"
)
_INBOUND_COLUMNS = f"{_AIRCRAFT_COLUMNS}, iata, origin, dest, flt_n_in, sta, ata"
_DELAY_SLOT_COLUMNS = "dly_1, dly_1_t, dly_2, dly_2_t"
_ROTATION_COLUMNS = (
    f"{_INBOUND_COLUMNS}, flt_n_out, std, atd, dly_real, {_DELAY_SLOT_COLUMNS}"
)
_MASTER_COLUMNS = f"""id, ad, transport, flt_type, reg, model, mtow, seats, stand, iata, flt_n, origin, dest,
    std, atd, dly_real, {_DELAY_SLOT_COLUMNS}, atot"""


def _surcharge_columns(percent_expr: str) -> str:
    return f"CASE WHEN {percent_expr} > 0 THEN {percent_expr} || '%' ELSE '' END AS surcharge, {percent_expr} > 0 AS flagged"


def _dl_report_sql(master: str) -> str:
    return f"SELECT {_ROTATION_COLUMNS}, {_surcharge_columns(sql.DL_PERCENT)} FROM {sql.join_same_carrier_legs(master)} WHERE carrier = 'DL'"


def _ey_report_sql(master: str) -> str:
    return f"""
    SELECT {_MASTER_COLUMNS.replace('iata', 'carrier AS iata')}, coalesce(dly_real >= 60, false) AS flagged
    FROM {master} WHERE ad = 'D' AND carrier IN ('EY', 'ETIHAD', 'ETHIAD')"""


def _ua_report_sql(master: str) -> str:
    return f"""
    SELECT {_AIRCRAFT_COLUMNS}, origin, dest, carrier_in AS iata_in, flt_n_in AS flt_in, sta, ata, adv_in,
        carrier_out AS iata_out, flt_n_out AS flt_out, std, atd, dly_real, dly_wo_hndlg, {_DELAY_SLOT_COLUMNS},
        {sql.ua_percent('adv_in')} || '%' AS turn_rate_in, {sql.ua_percent('dly_wo_hndlg')} || '%' AS turn_rate_out,
        CASE WHEN dly_real IS NULL THEN NULL WHEN dly_real = {sql.round_half_even('minutes_1 + minutes_2')} THEN ''
             ELSE 'YES' END AS info_required,
        turn_rate_in <> '0%' AS flag_rate_in, turn_rate_out <> '0%' AS flag_rate_out,
        coalesce({sql.first_digits('dly_1')} IN {sql.HANDLING_CODES_SQL}, false) AS flag_dly_1,
        coalesce({sql.first_digits('dly_2')} IN {sql.HANDLING_CODES_SQL}, false) AS flag_dly_2
    FROM {sql.join_same_carrier_legs(master)} WHERE carrier = 'UA'"""


def _iz_report_sql(master: str) -> str:
    return f"""
    SELECT {_ROTATION_COLUMNS}, dly_wo_hndlg, {_surcharge_columns(sql.iz_percent('dly_wo_hndlg'))}
    FROM {sql.join_from_departures(master)} WHERE carrier = 'IZ'"""


def _delay_report_sql(master: str, carrier: str, minutes: int) -> str:
    return f"""
    SELECT {_ROTATION_COLUMNS}, dly_wo_hndlg, dly_wo_hndlg >= {minutes} AS flagged
    FROM {sql.join_from_departures(master)} WHERE carrier = '{carrier}'"""


def _early_arrival_report_sql(master: str, carrier: str, minutes: int) -> str:
    return f"""
    SELECT {_INBOUND_COLUMNS}, adv_in, flt_n_out, std, atd, {_DELAY_SLOT_COLUMNS}, coalesce(adv_in >= {minutes}, false) AS flagged
    FROM {sql.join_from_arrivals(master)} WHERE carrier = '{carrier}'"""


def _report_queries(master: str) -> dict[str, str]:
    any_flag = "flag_rate_in OR flag_rate_out OR flag_dly_1 OR flag_dly_2"
    return {
        "Delays_DELTA": _dl_report_sql(master),
        "Delays_ETHIAD": _ey_report_sql(master),
        "Delays_UNITED": f"SELECT *, {any_flag} AS flagged FROM ({_ua_report_sql(master)})",
        "Delays_ARKIA": _iz_report_sql(master),
        "Delays_SICHUAN": _delay_report_sql(master, "3U", 60),
        "Delays_CHINA_SOUTHERN": _delay_report_sql(master, "CZ", 120),
        "Delays_CHINA_EASTERN": _delay_report_sql(master, "MU", 120),
        "Advance_AEROLINAS_ARGENTINAS": _early_arrival_report_sql(master, "AR", 120),
        "Advance_CHINA_AIRLINES": _early_arrival_report_sql(master, "CI", 60),
    }


def _cast_to_text(query: str, *timestamp_columns: str) -> str:
    formatted_timestamps = ", ".join(
        f"strftime({name}, '%d-%m-%Y %H:%M') AS {name}" for name in timestamp_columns
    )
    return rf"SELECT nullif(COLUMNS(*)::VARCHAR, '') AS '\0' FROM (SELECT * REPLACE ({formatted_timestamps}) FROM ({query}))"


def output_counts_sql(master: str = "master") -> str:
    """Build a query that counts total and flagged rows for the master table and each report."""
    output_queries = {
        "output": f"SELECT false AS flagged FROM {master}"
    } | _report_queries(master)
    return " UNION ALL ".join(
        f"SELECT '{name}' AS output_name, count(*) AS row_count, {count_where('flagged')} AS flagged_rows FROM ({query})"
        for name, query in output_queries.items()
    )


MONTHLY_MOVEMENTS = build_statement(f"SELECT {_MASTER_COLUMNS} FROM master")
DL_SURCHARGES = build_statement(_dl_report_sql("master"))
EY_DELAYS = build_statement(_ey_report_sql("master"))
UA_TURN_RATES = build_statement(_ua_report_sql("master"))
IZ_SURCHARGES = build_statement(_iz_report_sql("master"))
CARRIER_DELAYS = build_statement(
    " UNION ALL ".join(
        [
            _delay_report_sql("master", "3U", 60),
            _delay_report_sql("master", "CZ", 120),
            _delay_report_sql("master", "MU", 120),
        ]
    )
)
CARRIER_EARLY_ARRIVALS = build_statement(
    f"{_early_arrival_report_sql('master', 'AR', 120)} UNION ALL {_early_arrival_report_sql('master', 'CI', 60)}"
)

MONTHLY_SUITE = build_statement(
    f"""
    SELECT report, id, sta, std, adv_in, dly_real, dly_wo_hndlg, surcharge, turn_rate_in, turn_rate_out,
        info_required, flagged
    FROM ({' UNION ALL BY NAME '.join(
        f"SELECT '{name}' AS report, * FROM ({query})" for name, query in _report_queries('master').items())})"""
)

ALL_MONTHS_BACKFILL = build_statement(
    " UNION ALL ".join(
        f"""(WITH chosen AS MATERIALIZED {sql.select_monthly_master(month)}
        SELECT {month} AS month_no, * FROM ({output_counts_sql('chosen')}) WHERE row_count > 0)"""
        for month in range(1, 13)
    )
)

MASTER_SINK = build_statement(
    " UNION ALL ".join(
        f"SELECT {month} AS month_no, {_MASTER_COLUMNS} FROM {sql.select_monthly_master(month)}"
        for month in range(1, 13)
    )
)
SKIP_EMPTY_REPORT = build_statement(
    f"""
    SELECT output_name, row_count, row_count = 0 AS skipped FROM ({output_counts_sql()}) WHERE output_name <> 'output'
    UNION ALL SELECT 'Delays_NEW_60', count(*), count(*) = 0 FROM ({_delay_report_sql('master', 'NEW', 60)})"""
)

DELTA_SURCHARGES = build_statement(_dl_report_sql("legs"))
ETIHAD_DELAYS = build_statement(_ey_report_sql("legs"))
UNITED_TURN_RATES = build_statement(_ua_report_sql("legs"))
ARKIA_SURCHARGES = build_statement(_iz_report_sql("legs"))

REPORT_TEXT_EXPORT = build_statement(
    _cast_to_text(f"SELECT {_MASTER_COLUMNS} FROM master", "std", "atd")
)
REPORT_SINK = build_statement(
    _cast_to_text(_dl_report_sql("master"), "sta", "ata", "std", "atd")
)

CUSTOM_FLAGS = build_statement(f"""
    SELECT src_order, id, mtow, dly_1_t, dly_2, atd,
        coalesce({sql.parse_number("replace(mtow, ',', '.')")} >= 250, false) AS flag_heavy,
        coalesce({sql.parse_number("replace(dly_1_t, ',', '.')")} >= 30.5, false) AS flag_long_cause,
        coalesce({sql.trim_whitespace('dly_2')} <> '', false) AS flag_second_code,
        coalesce(hour(atd) < 7 OR hour(atd) > 21, false) AS flag_night
    FROM master""")

_PRESET_ROWS = f"""
    SELECT preset_id, id, carrier, flt_n_in, sta, flt_n_out, std, minutes,
        coalesce(minutes >= min_minutes, false) AS flagged
    FROM (SELECT 'delay' AS report_kind, dly_wo_hndlg AS minutes, * FROM {sql.join_from_departures('master')}
          UNION ALL SELECT 'early', adv_in, * FROM {sql.join_from_arrivals('master')})
    JOIN presets USING (carrier, report_kind)"""

PRESET_REPORTS = build_statement(_PRESET_ROWS)

PRESET_REPORT_FOLDERS = build_statement(f"""
    SELECT DISTINCT
        concat_ws('_', CASE report_kind WHEN 'delay' THEN 'Delays' ELSE 'Early' END, p.carrier, min_minutes)
            AS report_name,
        count(flagged) AS row_count, {count_where('flagged')} AS flagged_rows, count(flagged) > 0 AS written
    FROM presets p LEFT JOIN ({_PRESET_ROWS}) USING (preset_id)
    WHERE report_kind IN ('delay', 'early') AND p.carrier IS NOT NULL
    GROUP BY preset_id, report_kind, p.carrier, min_minutes""")
