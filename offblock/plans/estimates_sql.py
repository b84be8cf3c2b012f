"""DuckDB reference query for the frequent late routes job."""

from offblock.operators.legs_sql import build_statement

APPROX_FREQUENT_LATE_ROUTES = build_statement("""
    SELECT carrier, origin, dest, count(*) AS late_estimate, (sum(count(*)) OVER ())::BIGINT AS total_late
    FROM legs WHERE ad = 'D' AND dly_real > 15 AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY carrier, origin, dest QUALIFY late_estimate >= 0.002 * total_late""")
