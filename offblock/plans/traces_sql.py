"""DuckDB reference queries for the single-rule traces."""

from offblock.operators import legs_sql as sql
from offblock.operators.legs_sql import build_statement

_LEG_COLUMNS = "src_order, id, ad, std"
_TURN_RATES = f"""
    SELECT id, carrier, adv_in, dly_wo_hndlg, {sql.ua_percent('adv_in')} || '%' AS turn_rate_in,
        {sql.ua_percent('dly_wo_hndlg')} || '%' AS turn_rate_out
    FROM rotations"""


def _select_from_legs(columns: str, where: str = "true") -> str:
    return build_statement(f"SELECT src_order, {columns} FROM legs WHERE {where}")


def _surcharge_column(percent_expr: str) -> str:
    return f"coalesce(nullif({percent_expr}, 0) || '%', '') AS surcharge"


CLEAN_CODE = _select_from_legs("iata, carrier")
NORMALIZE_DIRECTION = _select_from_legs("written.ad, legs.ad AS term")
NORMALIZE_TRANSPORT = _select_from_legs("written.transport, legs.transport AS term")
NORMALIZE_FLIGHT_TYPE = _select_from_legs("written.flt_type, legs.flt_type AS term")
SCHEDULE_TIMESTAMP = _select_from_legs("std_1, std_2, std")
PARSE_TIMESTAMP = _select_from_legs("atd, written.atd AS atd_text")
PARSE_NUMBER = _select_from_legs(
    "dly_1, code_1, dly_1_t, minutes_1, dly_2, code_2, dly_2_t, minutes_2"
)

MONTH_DEPARTURES = build_statement(f"SELECT {_LEG_COLUMNS} FROM master WHERE ad = 'D'")
DISTINCT_ROTATION_IDS = build_statement(
    "SELECT DISTINCT id FROM master WHERE id IS NOT NULL"
)
LINKED_ARRIVALS = build_statement(f"SELECT {_LEG_COLUMNS} FROM master WHERE ad = 'A'")
MONTH_SCOPE = build_statement(f"SELECT {_LEG_COLUMNS} FROM master")
REQUIRE_COLUMNS = build_statement("""
    SELECT id, ad, transport, flt_type, reg, model, mtow, stand, iata, flt_n, origin, dest, std, atd,
        dly_1, dly_1_t, dly_2, dly_2_t
    FROM master""")
CARRIER_DIRECTION_FILTER = _select_from_legs(
    "id, ad, std, carrier",
    "ad IN ('A', 'D') AND carrier IN ('DL', 'EY', 'ETIHAD', 'ETHIAD', 'UA', 'IZ', '3U', 'CZ', 'MU', 'AR', 'CI')",
)
LATEST_LEG = build_statement(
    f"SELECT {_LEG_COLUMNS} FROM {sql.select_latest('legs', 'id, ad')} WHERE ad IN ('A', 'D')"
)
LEG_PROJECTION = build_statement("""
    SELECT id, src_order AS src_order_in, carrier AS carrier_in, transport AS transport_a, flt_type AS flt_type_a,
        flt_n AS flt_n_in, reg AS reg_in, dest AS station_in, std AS sta, atd AS ata, dly_real AS dly_in, adv_in
    FROM legs WHERE ad = 'A'""")
REPORT_LAYOUT = build_statement("""
    SELECT id, NULL::VARCHAR AS transport_a, transport AS transport_d, NULL::VARCHAR AS flt_type_a,
        flt_type AS flt_type_d, reg, model, mtow, stand, iata, origin, dest,
        NULL::VARCHAR AS flt_n_in, NULL::TIMESTAMP AS sta, NULL::TIMESTAMP AS ata, flt_n AS flt_n_out, std, atd,
        dly_real, dly_1, dly_1_t, dly_2, dly_2_t, dly_wo_hndlg
    FROM legs WHERE ad = 'D'""")
REPORT_ORDER = build_statement(
    f"SELECT {_LEG_COLUMNS} FROM legs ORDER BY std NULLS LAST, id NULLS LAST, src_order"
)

REAL_DELAY = _select_from_legs("std, atd, dly_real")
EARLY_ARRIVAL = _select_from_legs("std AS sta, atd AS ata, adv_in", "ad = 'A'")
HANDLING_MINUTES = _select_from_legs(
    "dly_1, dly_1_t, dly_2, dly_2_t, handling_1, handling_2"
)
NET_DELAY = _select_from_legs(
    "dly_real, code_1, minutes_1, code_2, minutes_2, dly_wo_hndlg"
)
TURN_RATE_TIER = build_statement(_TURN_RATES)
SURCHARGE_TIER = _select_from_legs(
    f"carrier, dly_wo_hndlg, {_surcharge_column(sql.iz_percent('dly_wo_hndlg'))}",
    "ad = 'D'",
)
DAYTIME_WINDOW = _select_from_legs(
    "atd, coalesce(atd::TIME BETWEEN '07:00:00' AND '21:59:59', false) AS daytime",
    "ad = 'D'",
)
FERRY_ROTATION = build_statement("""
    SELECT id, carrier, flt_type_a, flt_type_d, coalesce('FERRY' IN (flt_type_a, flt_type_d), false) AS ferry
    FROM rotations""")
DAYTIME_SURCHARGE = build_statement(
    f"SELECT id, carrier, dly_real, atd, flt_type_a, flt_type_d, {_surcharge_column(sql.DL_PERCENT)} FROM rotations"
)

FLAG_THRESHOLD = _select_from_legs(
    f"""dly_real, dly_1_t, coalesce(dly_real >= 60, false) AS flag_delay,
    coalesce({sql.parse_number("replace(dly_1_t, ',', '.')")} >= 60, false) AS flag_typed"""
)
FLAG_NONEMPTY = _select_from_legs(
    f"""dly_1, dly_2, coalesce({sql.trim_whitespace('dly_1')} <> '', false) AS flag_dly_1,
    coalesce({sql.trim_whitespace('dly_2')} <> '', false) AS flag_dly_2"""
)
FLAG_TURN_RATE = build_statement(f"""
    SELECT id, turn_rate_in, turn_rate_out, coalesce(adv_in > 60, false) AS flag_rate_in,
        dly_wo_hndlg > 60 AS flag_rate_out
    FROM ({_TURN_RATES})""")
FLAG_HANDLING_CODE = _select_from_legs(
    f"""dly_1, dly_2,
    coalesce({sql.first_digits('dly_1')} IN {sql.HANDLING_CODES_SQL}, false) AS flag_dly_1,
    coalesce({sql.first_digits('dly_2')} IN {sql.HANDLING_CODES_SQL}, false) AS flag_dly_2"""
)
