"""DuckDB reference queries for the delay cause jobs."""

from offblock.operators.legs_sql import (
    HANDLING_CODES_SQL,
    clean_text,
    count_where,
    first_digits,
    parse_number,
    round_half_even,
    build_statement,
)

_CAUSE_GROUPS = (
    "PASSENGER",
    "CARGO",
    "RAMP",
    "TECHNICAL",
    "EQUIPMENT",
    "CREW",
    "WEATHER",
    "AIRSPACE",
    "KNOCK_ON",
)
_CUSTOM_HANDLING_CODES = (
    "(SELECT code FROM delay_codes WHERE cause_group IN ('RAMP', 'CARGO'))"
)


def _unpivot_slots(rows: str) -> str:
    return f"""(
    SELECT *, 1 AS slot, code_1 AS code, minutes_1 AS minutes, dly_1 AS code_text, dly_1_t AS minutes_text FROM {rows}
    UNION ALL SELECT *, 2, code_2, minutes_2, dly_2, dly_2_t FROM {rows})"""


NET_DELAY_CUSTOM_CODES = build_statement(f"""
    SELECT *, {round_half_even('greatest(coalesce(dly_real, 0) - custom_minutes, 0)')} AS net_custom
    FROM (SELECT src_order, id, carrier, dly_real, dly_wo_hndlg AS net_standard,
              if(code_1 IN {_CUSTOM_HANDLING_CODES}, minutes_1, 0) + if(code_2 IN {_CUSTOM_HANDLING_CODES}, minutes_2, 0) AS custom_minutes
          FROM legs WHERE ad = 'D')""")

DELAY_RECONCILIATION = build_statement(f"""
    SELECT id, carrier, station, std, dly_real, {round_half_even('minutes_1 + minutes_2')} AS coded_minutes,
        dly_real - coded_minutes AS unexplained,
        CASE WHEN dly_1 IS NULL AND dly_2 IS NULL THEN 'uncoded' WHEN unexplained > 0 THEN 'under'
             ELSE 'over' END AS finding
    FROM current_departures WHERE dly_real <> coded_minutes""")

UNDEDUCTED_HANDLING_CODES = build_statement(
    f"""
    SELECT id, slot, carrier, code_text, minutes_text, try_cast({first_digits('code_text')} AS INT) AS apparent_code,
        CASE WHEN code IS NULL OR code NOT IN {HANDLING_CODES_SQL} THEN 'code'
             WHEN {parse_number('minutes_text')} IS NULL THEN 'minutes' END AS fault,
        dly_wo_hndlg
    FROM {_unpivot_slots('current_departures')} WHERE apparent_code IN {HANDLING_CODES_SQL} AND fault IS NOT NULL"""
)

HANDLING_SHARE_BY_STATION = build_statement(f"""
    SELECT station, carrier, month_start, count(*) AS departures, sum(gross)::BIGINT AS delay_minutes,
        sum(handling)::BIGINT AS handling_minutes, {count_where('handling > 0')} AS handling_departures,
        sum(handling) / nullif(sum(gross), 0) AS handling_share
    FROM (SELECT *, coalesce(dly_real, 0) AS gross, greatest(gross - dly_wo_hndlg, 0) AS handling FROM flown)
    GROUP BY ALL""")

DELAY_CAUSE_PARETO = build_statement(f"""
    SELECT carrier, code, cause_group, code IN {HANDLING_CODES_SQL} AS handling, slots, minutes,
        (row_number() OVER ranked)::INT AS place,
        sum(minutes) OVER ranked / nullif(sum(minutes) OVER (PARTITION BY carrier), 0) AS cumulative_share
    FROM (SELECT carrier, code, count(*) AS slots, sum({round_half_even('minutes')})::BIGINT AS minutes
          FROM {_unpivot_slots('current_departures')} WHERE code IS NOT NULL AND minutes > 0 GROUP BY ALL)
    LEFT JOIN delay_codes USING (code)
    WINDOW ranked AS (PARTITION BY carrier ORDER BY minutes DESC, code)""")

DELAY_GROUP_MATRIX = build_statement(f"""
    SELECT station, month_start,
        {', '.join(f"sum(if(minutes > 0 AND cause_group = '{g}', minutes, 0)) AS {g.lower()}" for g in _CAUSE_GROUPS)},
        sum(if(minutes > 0 AND coalesce(cause_group, '') NOT IN {_CAUSE_GROUPS}, minutes, 0)) AS unlisted
    FROM {_unpivot_slots('flown')} LEFT JOIN delay_codes USING (code) GROUP BY ALL""")

DELAY_CAUSE_ASSOCIATIONS = build_statement(f"""
    WITH coded AS (
        SELECT carrier, station, {clean_text('model')} AS model, transport, cause_group
        FROM flown JOIN delay_codes ON code = code_1 WHERE dly_real > 0),
    shares AS (SELECT cause_group, count(*) AS all_hits, sum(count(*)) OVER () AS n FROM coded GROUP BY 1),
    rules AS (
        SELECT carrier, station, model, transport, cause_group, count(*) AS hits
        FROM coded GROUP BY cause_group, CUBE (carrier, station, model, transport)
        HAVING grouping(carrier, station, model, transport) < 15
            AND (carrier IS NOT NULL OR grouping(carrier) = 1) AND (station IS NOT NULL OR grouping(station) = 1)
            AND (model IS NOT NULL OR grouping(model) = 1) AND (transport IS NOT NULL OR grouping(transport) = 1))
    SELECT carrier, station, model, transport, cause_group, cases, hits,
        hits / cases AS confidence, (hits / cases) / (all_hits / n) AS lift
    FROM (SELECT *, (sum(hits) OVER (PARTITION BY carrier, station, model, transport))::BIGINT AS cases FROM rules)
    JOIN shares USING (cause_group)
    WHERE hits >= 5 AND hits * 1000 >= n AND hits * n >= 2 * cases * all_hits""")
