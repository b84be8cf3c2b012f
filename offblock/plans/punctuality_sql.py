"""DuckDB SQL reference queries for the punctuality statistics."""

from offblock.operators.legs_sql import IS_LATE, count_where, build_statement

PUNCTUALITY_ROLLUP = build_statement(f"""
    SELECT (3 - grouping(carrier) - grouping(station) - grouping(month_start))::INT AS depth,
        carrier, station, month_start, count(*) AS departures, {count_where(IS_LATE)} AS late,
        avg(if({IS_LATE}, 0, 1)) AS on_time_share, avg(coalesce(dly_real, 0)) AS mean_delay,
        avg(dly_wo_hndlg) AS mean_net, count(DISTINCT reg) AS aircraft
    FROM flown GROUP BY ROLLUP (carrier, station, month_start) HAVING count(*) > 0""")

HOUR_WEEKDAY_PROFILE = build_statement(f"""
    WITH timed AS (SELECT * FROM current_legs WHERE std IS NOT NULL AND atd IS NOT NULL AND station IS NOT NULL),
    grid AS (
        SELECT station, (h // 24 + 1)::INT AS weekday_no, (h % 24)::INT AS hour_no
        FROM (SELECT station, unnest(range(168)) AS h FROM (SELECT DISTINCT station FROM timed))),
    planned AS (
        SELECT station, isodow(std) AS weekday_no, hour(std) AS hour_no, count(*) AS scheduled,
            {count_where("ad = 'D' AND dly_real > 15")} AS late, {count_where("ad = 'A' AND adv_in > 15")} AS early
        FROM timed GROUP BY ALL),
    happened AS (
        SELECT station, isodow(atd) AS weekday_no, hour(atd) AS hour_no, count(*) AS actual FROM timed GROUP BY ALL)
    SELECT grid.*, coalesce(scheduled, 0) AS scheduled_legs, coalesce(actual, 0) AS actual_legs,
        coalesce(late, 0) AS late_departures, coalesce(early, 0) AS early_arrivals,
        (late + early) / scheduled AS off_schedule_share
    FROM grid LEFT JOIN planned USING (station, weekday_no, hour_no)
    LEFT JOIN happened USING (station, weekday_no, hour_no)""")

WORST_DEPARTURES = build_statement("""
    SELECT carrier, month_start,
        (row_number() OVER (PARTITION BY carrier, month_start ORDER BY dly_wo_hndlg DESC, std, id))::INT AS place,
        id, flt_n, station, std, dly_real, dly_wo_hndlg
    FROM flown WHERE carrier IS NOT NULL AND dly_wo_hndlg > 0 QUALIFY place <= 10""")

ROUTE_DELAY_PERCENTILES = build_statement("""
    SELECT origin, dest, transport, count(*) AS departures, quantile_cont(minutes, 0.5) AS p50,
        quantile_cont(minutes, 0.9) AS p90, quantile_cont(minutes, 0.99) AS p99, max(minutes) AS max_delay
    FROM (SELECT *, coalesce(dly_real, 0) AS minutes FROM flown WHERE origin IS NOT NULL AND dest IS NOT NULL)
    GROUP BY ALL""")

ROLLING_PUNCTUALITY = build_statement(
    f"""
    SELECT carrier, station, flight_date, {count_where('std::DATE = flight_date')} AS departures,
        {count_where(f'std::DATE = flight_date AND {IS_LATE}')} AS late,
        count(*) AS departures_28, {count_where(IS_LATE)} AS late_28,
        avg(if({IS_LATE}, 1, 0)) AS late_share_28, avg(dly_wo_hndlg) AS mean_net_28
    FROM (SELECT DISTINCT carrier, station, std::DATE AS flight_date FROM flown) JOIN flown USING (carrier, station)
    WHERE flight_date - std::DATE BETWEEN 0 AND 27 GROUP BY carrier, station, flight_date"""
)

CARRIER_MONTH_RANKING = build_statement(
    f"""
    WITH ranked AS (
        SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY late_share))::INT AS place
        FROM (SELECT carrier, month_start, count(*) AS departures, {count_where(IS_LATE)} / count(*) AS late_share
              FROM flown WHERE carrier IS NOT NULL GROUP BY ALL))
    SELECT r.*, m.place AS place_last_month, y.late_share AS late_share_last_year
    FROM ranked r
    LEFT JOIN ranked m ON m.carrier = r.carrier AND m.month_start = r.month_start - INTERVAL 1 MONTH
    LEFT JOIN ranked y ON y.carrier = r.carrier AND y.month_start = r.month_start - INTERVAL 12 MONTH"""
)

LATE_FLIGHT_STREAKS = build_statement(f"""
    SELECT first(id ORDER BY std, id) AS first_id, carrier, flt_n, min(std) AS first_std, max(std) AS last_std,
        count(*) AS departures, sum(dly_real)::BIGINT AS delay_minutes
    FROM (SELECT *, row_number() OVER (PARTITION BY carrier, flt_n ORDER BY std, id)
                  - row_number() OVER (PARTITION BY carrier, flt_n, {IS_LATE} ORDER BY std, id) AS run
          FROM flown WHERE carrier IS NOT NULL AND flt_n IS NOT NULL)
    WHERE {IS_LATE} GROUP BY carrier, flt_n, run HAVING count(*) >= 3""")
