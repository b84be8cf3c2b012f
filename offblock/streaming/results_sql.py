"""DuckDB reference queries for each streaming job's expected output after all input is processed."""

from offblock.operators.legs_sql import (
    IS_LATE,
    count_where,
    priced,
    seconds_between,
    join_legs,
    build_statement,
)

STREAM_FEED_INTAKE = build_statement(f"""
    SELECT msg_id, id, ad, {seconds_between('sent_at', 'received_at')} AS lag_seconds,
        CASE WHEN msg_id NOT IN (SELECT msg_id FROM messages) THEN 'rejected'
             WHEN lag_seconds > 86400 THEN 'late' ELSE 'accepted' END AS status
    FROM feed""")

STREAM_LIVE_LEGS = build_statement(
    """
    SELECT id, ad, msg_id, if(atd IS NULL, 'planned', 'flown') AS state, carrier, std, atd, dly_real, dly_wo_hndlg
    FROM newest WHERE msg_type = 'SET'
    UNION ALL BY NAME SELECT id, ad, msg_id, 'cancelled' AS state FROM newest WHERE msg_type = 'CANCEL'"""
)

STREAM_ROTATION_PAIRS = build_statement(
    f"""
    SELECT a.msg_id AS arrival_msg_id, d.msg_id AS departure_msg_id, id, d.carrier, a.atd AS ata, d.atd,
        {seconds_between('a.atd', 'd.atd')} AS ground_seconds, a.adv_in, d.dly_real
    FROM messages a JOIN messages d USING (id, msg_type)
    WHERE msg_type = 'SET' AND id <> '0' AND a.ad = 'A' AND d.ad = 'D' AND ground_seconds BETWEEN 0 AND 172800"""
)

STREAM_SURCHARGE_ALERTS = build_statement(f"""
    WITH inbound AS (SELECT * FROM newest WHERE msg_type = 'SET' AND ad = 'A'),
    outbound AS (SELECT * FROM newest WHERE msg_type = 'SET' AND ad = 'D')
    SELECT id, carrier, std, pct_in, pct_out
    FROM {priced(join_legs('inbound', 'outbound', 'LEFT', 'a.carrier = d.carrier'))}
    WHERE pct_in > 0 OR pct_out > 0""")

STREAM_OVERDUE_DEPARTURES = build_statement(
    """
    WITH kept AS (SELECT * FROM messages WHERE ad = 'D'),
    plans AS (
        SELECT id, carrier, station, std, std + INTERVAL 60 MINUTE AS deadline FROM kept
        WHERE msg_type = 'SET' AND std IS NOT NULL AND atd IS NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at, msg_id) = 1)
    SELECT * FROM plans LEFT JOIN (
        SELECT id, min(sent_at) AS resolved_at FROM kept WHERE msg_type = 'CANCEL' OR atd IS NOT NULL GROUP BY id)
        USING (id)
    WHERE (resolved_at IS NULL OR resolved_at > deadline) AND deadline < (SELECT max(sent_at) FROM kept)"""
)

STREAM_PRESET_BREACHES = build_statement("""
    SELECT src_order, preset_id, report_kind, id, carrier, std,
        CASE WHEN ad = 'D' AND report_kind = 'delay' THEN dly_wo_hndlg
             WHEN ad = 'A' AND report_kind = 'early' THEN adv_in END AS minutes
    FROM legs JOIN presets USING (carrier) WHERE minutes >= min_minutes""")

_DEPARTURES = """(
    SELECT DISTINCT station, id, std, atd, coalesce(dly_real, 0) AS dly_real FROM legs
    WHERE ad = 'D' AND station IS NOT NULL AND std IS NOT NULL AND atd IS NOT NULL)"""

STREAM_SLIDING_DELAYS = build_statement(f"""
    SELECT station, date_trunc('hour', atd) - to_hours(back) AS window_start, count(*) AS departures,
        {count_where(IS_LATE)} AS late, sum(dly_real)::BIGINT AS delay_minutes, max(dly_real) AS max_delay
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM {_DEPARTURES}) GROUP BY ALL""")

STREAM_DISRUPTION_SESSIONS = build_statement(f"""
    WITH marked AS (
        SELECT *, atd >= lag(atd) OVER (PARTITION BY station ORDER BY atd) + INTERVAL 90 MINUTE AS is_new
        FROM {_DEPARTURES} WHERE dly_real >= 60)
    SELECT station, min(atd) AS first_atd, max(atd) AS last_atd, count(*) AS departures,
        sum(dly_real)::BIGINT AS delay_minutes, max(dly_real) AS max_delay
    FROM (SELECT *, {count_where('is_new')} OVER (PARTITION BY station ORDER BY atd) AS episode FROM marked)
    GROUP BY station, episode""")
