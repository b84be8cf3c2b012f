"""DuckDB reference queries for the ground operations jobs."""

from offblock.operators.legs_sql import (
    clean_text,
    count_where,
    seconds_between,
    build_statement,
    trim_whitespace,
)

_GROUND_STAYS = f"(SELECT * FROM rotations WHERE station IS NOT NULL AND {seconds_between('ata', 'atd')} BETWEEN 1 AND 172800)"

GROUND_TIME_SUMMARY = build_statement(
    f"""
    SELECT carrier, {clean_text('model')} AS model, count(*) AS rotations,
        avg(scheduled) AS mean_scheduled, avg(actual) AS mean_actual,
        {count_where('actual > scheduled')} AS overruns, {count_where('dly_in > 15')} AS late_in,
        {count_where('dly_in > 15 AND coalesce(dly_real, 0) <= 15')} AS recovered
    FROM (SELECT *, {seconds_between('sta', 'std')} / 60 AS scheduled, {seconds_between('ata', 'atd')} / 60 AS actual FROM rotations)
    WHERE scheduled > 0 AND scheduled <= 2880 AND actual > 0 AND actual <= 2880 GROUP BY 1, 2"""
)

STAND_OVERLAPS = build_statement(f"""
    WITH stays AS {_GROUND_STAYS}
    SELECT a.id, station, stand, a.ata, a.atd, count(*) AS overlap_count,
        {count_where('a.sta < b.std AND b.sta < a.std')} AS planned_clashes
    FROM stays a JOIN stays b USING (station, stand)
    WHERE a.id <> b.id AND a.ata < b.atd AND b.ata < a.atd GROUP BY ALL""")

PEAK_GROUND_LOAD = build_statement(f"""
    WITH pieces AS (
        SELECT station, midnight::DATE AS ground_date, greatest(ata, midnight) AS comes,
            least(atd, midnight + INTERVAL 1 DAY) AS goes
        FROM (SELECT *, unnest(range(ata::DATE::TIMESTAMP, atd, INTERVAL 1 DAY)) AS midnight FROM {_GROUND_STAYS})),
    loads AS (
        SELECT station, ground_date, instant, count(*) AS present
        FROM (SELECT DISTINCT station, ground_date, comes AS instant FROM pieces)
        JOIN pieces USING (station, ground_date) WHERE comes <= instant AND instant < goes GROUP BY ALL)
    SELECT station, ground_date, stays, peak, peak_at, ground_seconds
    FROM (SELECT station, ground_date, count(*) AS stays, sum({seconds_between('comes', 'goes')})::BIGINT AS ground_seconds
          FROM pieces GROUP BY ALL)
    JOIN (SELECT station, ground_date, max(present) AS peak, first(instant ORDER BY present DESC, instant) AS peak_at
          FROM loads GROUP BY ALL) USING (station, ground_date)""")

TAXI_OUT_OUTLIERS = build_statement(f"""
    WITH timed AS (
        SELECT id, carrier, station, atd,
            ((hour(off) * 60 + minute(off) - hour(atd) * 60 - minute(atd) + 1440) % 1440)::INT AS taxi_minutes
        FROM (SELECT *, try_strptime({trim_whitespace('atot')}, '%H:%M') AS off FROM flown)
        WHERE station IS NOT NULL AND regexp_full_match({trim_whitespace('atot')}, '([01]?[0-9]|2[0-3]):[0-5][0-9]'))
    SELECT *, median(abs(taxi_minutes - station_median)) OVER (PARTITION BY station) AS station_mad
    FROM (SELECT *, median(taxi_minutes::DOUBLE) OVER (PARTITION BY station) AS station_median FROM timed)
    QUALIFY taxi_minutes - station_median > 5 * greatest(station_mad, 1)""")
