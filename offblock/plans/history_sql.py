"""DuckDB reference queries for the full-history jobs."""

from offblock.operators.legs_sql import (
    join_from_arrivals,
    join_from_departures,
    join_same_carrier_legs,
    build_statement,
)

CHRONOLOGICAL_MOVEMENTS = build_statement("""
    SELECT src_order, row_number() OVER (ORDER BY std NULLS LAST, src_order) AS seq_no, id, std_1, std_2, std
    FROM legs""")

NORMALIZED_MOVEMENTS = build_statement("""
    SELECT src_order, id, ad, carrier, transport, flt_type, std, atd, code_1, minutes_1, code_2, minutes_2
    FROM legs""")

CURRENT_LEG_TABLE = build_statement("""
    SELECT src_order, id, ad, transport, flt_type, reg, model, mtow, seats, stand, iata, flt_n, origin, dest,
        std, atd, dly_real, dly_1, dly_1_t, dly_2, dly_2_t, atot, carrier, station, month_start, adv_in,
        dly_wo_hndlg, code_1, minutes_1, code_2, minutes_2
    FROM current_legs""")

CROSS_MONTH_ARRIVALS = build_statement("""
    SELECT src_order, report_month, id, carrier, std AS sta,
        date_diff('month', month_start, report_month)::INT AS months_apart
    FROM legs
    JOIN (SELECT DISTINCT id, month_start AS report_month FROM legs WHERE ad = 'D' AND std IS NOT NULL) USING (id)
    WHERE ad = 'A' AND month_start IS DISTINCT FROM report_month""")

PAIR_ROTATIONS = build_statement(f"""
    SELECT carrier, id, transport_a, transport_d, flt_type_a, flt_type_d, reg, model, mtow, stand, origin, dest,
        flt_n_in, sta, ata, adv_in, flt_n_out, std, atd, dly_real, dly_wo_hndlg
    FROM {join_same_carrier_legs('legs')}""")

ARRIVALS_WITH_DEPARTURE = build_statement(f"""
    SELECT carrier, id, flt_n_in, sta, ata, adv_in, has_departure AS matched,
        carrier_out, flt_n_out, reg, stand, origin, dest, std, atd
    FROM {join_from_arrivals('legs')} WHERE carrier IS NOT NULL""")

DEPARTURES_WITH_ARRIVAL = build_statement(f"""
    SELECT carrier, id, flt_n_out, std, atd, dly_real, dly_wo_hndlg, has_arrival AS matched,
        carrier_in, flt_n_in, sta, ata
    FROM {join_from_departures('legs')} WHERE carrier IS NOT NULL""")
