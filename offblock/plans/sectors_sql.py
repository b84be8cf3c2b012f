"""DuckDB reference query for matching departures to their landings."""

from offblock.operators.legs_sql import clean_text, seconds_between, build_statement

FLIGHT_SECTORS = build_statement(
    f"""
    SELECT d.id, d.carrier, d.origin, d.dest, d.std, a.id AS arrival_id,
        {seconds_between('d.std', 'a.std')} AS planned_seconds, {seconds_between('d.atd', 'a.atd')} AS actual_seconds, a.adv_in,
        CASE WHEN a.id IS NOT NULL THEN 'landed'
             WHEN d.dest IN (SELECT station FROM current_legs) THEN 'missing' ELSE 'outside' END AS status
    FROM current_departures d LEFT JOIN current_arrivals a
        ON {clean_text('a.reg')} = {clean_text('d.reg')} AND a.origin = d.origin AND a.dest = d.dest AND a.id <> d.id
        AND a.std > d.std AND a.std <= d.std + INTERVAL 24 HOUR
    WHERE d.std IS NOT NULL AND d.reg IS NOT NULL AND d.origin IS NOT NULL AND d.dest IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY a.std, a.src_order DESC) = 1"""
)
