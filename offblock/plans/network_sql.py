"""DuckDB reference query for tracing knock-on delays to their root cause."""

from offblock.operators.legs_sql import HANDLING_CODES_SQL, clean_text, build_statement

KNOCK_ON_ROOT_CAUSES = build_statement(f"""
    WITH RECURSIVE linked AS MATERIALIZED (
        SELECT id, dly_real, station, coalesce(code_1 IN {HANDLING_CODES_SQL} OR code_2 IN {HANDLING_CODES_SQL}, false) AS handling,
            CASE WHEN lag(dly_real) OVER aircraft > 0 AND (code_1 = 93 OR code_2 = 93)
                AND lag(dest) OVER aircraft = origin AND std <= lag(std) OVER aircraft + INTERVAL 24 HOUR
                THEN lag(id) OVER aircraft END AS parent
        FROM flown WHERE reg IS NOT NULL
        WINDOW aircraft AS (PARTITION BY {clean_text('reg')} ORDER BY std, id) QUALIFY dly_real > 0),
    traced AS (
        SELECT id, dly_real, id AS root_id, station AS root_station, 0 AS hops, handling AS root_handling
        FROM linked WHERE parent IS NULL
        UNION ALL
        SELECT linked.id, linked.dly_real, root_id, root_station, hops + 1, root_handling
        FROM linked JOIN traced ON linked.parent = traced.id)
    SELECT * FROM traced""")
