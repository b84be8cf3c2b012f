"""DuckDB reference queries for the correction jobs."""

from offblock.operators.legs_sql import count_where, select_ledger, build_statement

_LEG_STATE_COLUMNS = "id, ad, carrier, flt_n, std, atd, dly_real, dly_wo_hndlg"

LEG_UPSERT = build_statement(
    f"""
    SELECT {_LEG_STATE_COLUMNS}, 'kept' AS outcome, NULL::BIGINT AS msg_id FROM current_legs ANTI JOIN newest USING (id, ad)
    UNION ALL
    SELECT {_LEG_STATE_COLUMNS}, 'updated', msg_id FROM newest SEMI JOIN current_legs USING (id, ad) WHERE msg_type = 'SET'
    UNION ALL
    SELECT {_LEG_STATE_COLUMNS}, 'inserted', msg_id FROM newest ANTI JOIN current_legs USING (id, ad) WHERE msg_type = 'SET'"""
)

LEG_VERSION_HISTORY = build_statement(f"""
    SELECT msg_id, id, ad, {count_where("msg_type = 'SET'")} OVER leg AS version,
        sent_at AS valid_from, lead(sent_at) OVER leg AS valid_to, lead(msg_type) OVER leg AS ended_by,
        std, atd, dly_1, dly_1_t, dly_wo_hndlg
    FROM messages WINDOW leg AS (PARTITION BY id, ad ORDER BY sent_at, msg_id)
    QUALIFY msg_type = 'SET'""")

SURCHARGE_RESTATEMENT = build_statement(f"""
    WITH corrected AS (
        SELECT * FROM legs ANTI JOIN newest USING (id, ad)
        UNION ALL BY NAME SELECT * FROM newest WHERE msg_type = 'SET')
    SELECT carrier, id, b.std, b.pct_in + b.pct_out AS pct_before, coalesce(a.pct_in + a.pct_out, 0) AS pct_after,
        CASE sign(pct_after - pct_before) WHEN 1 THEN 'raised' WHEN -1 THEN 'lowered' ELSE 'same' END AS verdict
    FROM {select_ledger('legs')} b LEFT JOIN {select_ledger('corrected')} a USING (carrier, id)
    WHERE id IN (SELECT id FROM messages)""")

MONTHLY_TOTALS_REFRESH = build_statement("""
    WITH added AS (SELECT * FROM newest WHERE ad = 'D' AND msg_type = 'SET'),
    touched AS (
        SELECT month_start FROM current_departures SEMI JOIN newest USING (id, ad)
        UNION SELECT month_start FROM added)
    SELECT month_start, carrier, count(*) AS departures, sum(coalesce(dly_real, 0))::BIGINT AS delay_minutes,
        sum(dly_wo_hndlg)::BIGINT AS net_minutes,
        coalesce(month_start IN (SELECT month_start FROM touched), false) AS rewritten
    FROM (SELECT * FROM current_departures ANTI JOIN newest USING (id, ad) UNION ALL BY NAME SELECT * FROM added)
    WHERE std IS NOT NULL GROUP BY month_start, carrier""")
