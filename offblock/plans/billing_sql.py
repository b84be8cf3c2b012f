"""DuckDB reference queries for the billing jobs."""

from offblock.operators.legs_sql import (
    clean_text,
    count_where,
    select_latest,
    select_ledger,
    null_if_missing,
    build_statement,
)

_LEDGER = select_ledger("legs")
_DUE = f"(SELECT carrier, id, std, pct_in + pct_out AS pct_due FROM {_LEDGER})"
_INVOICED = f"""(
    SELECT {clean_text(null_if_missing('iata'))} AS carrier, {null_if_missing('id')} AS id, count(*) AS invoice_lines,
        sum(coalesce(base_fee, 0))::DECIMAL(20, 2) AS base_fee,
        sum(coalesce(surcharge_fee, 0))::DECIMAL(20, 2) AS billed
    FROM handling_invoices GROUP BY 1, 2)"""

SURCHARGE_LEDGER = build_statement(f"SELECT * FROM {_LEDGER}")

SURCHARGE_STATEMENT = build_statement(f"""
    WITH ledger AS {_LEDGER}, sides AS (
        SELECT carrier, std, 'out' AS side, pct_out AS pct FROM ledger
        UNION ALL SELECT carrier, std, 'in', pct_in FROM ledger WHERE carrier = 'UA')
    SELECT *, rotations / sum(rotations) OVER (PARTITION BY carrier, month_start, side) AS share
    FROM (SELECT carrier, date_trunc('month', std)::DATE AS month_start, side, pct, count(*) AS rotations
          FROM sides GROUP BY ALL)""")

INVOICE_VALIDATION = build_statement(f"""
    SELECT carrier, id, invoice_lines, base_fee, billed, pct_due,
        round(base_fee * pct_due * 0.01, 2)::DECIMAL(20, 2) AS due, (billed - due)::DECIMAL(20, 2) AS difference,
        CASE sign(difference) WHEN 0 THEN 'ok' WHEN 1 THEN 'over' WHEN -1 THEN 'under' ELSE 'unknown' END AS status
    FROM {_INVOICED} LEFT JOIN {_DUE} USING (carrier, id)""")

UNBILLED_SURCHARGE_AGEING = build_statement(f"""
    SELECT *, CASE WHEN age_days > 90 THEN 'stale' WHEN age_days > 30 THEN 'overdue'
                   WHEN age_days <= 30 THEN 'fresh' END AS age_band
    FROM (SELECT carrier, id, std, pct_due, invoice_lines IS NOT NULL AS invoiced,
              ((SELECT max(billed_on) FROM handling_invoices) - std::DATE)::INT AS age_days
          FROM {_DUE} LEFT JOIN {_INVOICED} USING (carrier, id)
          WHERE pct_due > 0 AND coalesce(billed, 0) <= 0)""")

BORDERLINE_SURCHARGES = build_statement(f"""
    SELECT carrier, id, due.std, pct_due, l.pct_in + l.pct_out AS pct_if_less, m.pct_in + m.pct_out AS pct_if_more
    FROM {_DUE} due JOIN {select_ledger('legs', -5)} l USING (carrier, id) JOIN {select_ledger('legs', 5)} m USING (carrier, id)
    WHERE pct_if_less <> pct_if_more""")

DISPUTE_DOSSIERS = build_statement(f"""
    SELECT due.carrier, due.id, due.std, pct_due,
        list(struct_pack(src_order, ad, std := legs.std, atd, dly_1, dly_1_t, dly_2, dly_2_t) ORDER BY src_order)
            AS evidence
    FROM {_DUE} due JOIN legs ON legs.id = due.id
    WHERE pct_due > 0 AND due.id <> '0' GROUP BY ALL""")

_GROSS_DELAY_LEDGER = select_ledger(
    "(SELECT * REPLACE (coalesce(dly_real, 0) AS dly_wo_hndlg) FROM legs)"
)
_DATED_DEPARTURES = select_latest("legs", "carrier, id", "ad = 'D' AND std IS NOT NULL")

FORFEITED_REVENUE = build_statement(f"""
    SELECT carrier, station, month_start, count(*) AS departures, {count_where('lost > 0')} AS lowered,
        {count_where('lost > 0 AND invoice_lines IS NULL')} AS unpriced,
        coalesce(sum(base_fee) FILTER (lost > 0), 0)::DECIMAL(20, 2) AS fees_affected,
        coalesce(sum(round(base_fee * lost * 0.01, 2)), 0)::DECIMAL(20, 2) AS forfeited
    FROM (SELECT carrier, id, greatest(gross.pct_out - net.pct_out, 0) AS lost
          FROM {_LEDGER} net JOIN {_GROSS_DELAY_LEDGER} gross USING (carrier, id) WHERE carrier <> 'DL')
    JOIN {_DATED_DEPARTURES} USING (carrier, id) LEFT JOIN {_INVOICED} USING (carrier, id)
    GROUP BY ALL""")

SURCHARGE_MONTH_CLOSE = build_statement(f"""
    WITH lines AS (
        SELECT {clean_text(null_if_missing('iata'))} AS carrier, {null_if_missing('id')} AS id, billed_on, surcharge_fee
        FROM handling_invoices),
    postings AS (
        SELECT carrier, std::DATE AS day, round(base_fee * pct_due * 0.01, 2) AS due,
            pct_due > 0 AND invoice_lines IS NULL AS lacks_line
        FROM {_DUE} LEFT JOIN {_INVOICED} USING (carrier, id)
        UNION ALL BY NAME
        SELECT carrier, billed_on AS day, surcharge_fee AS fee, pct_due IS NOT NULL AS matches
        FROM lines LEFT JOIN {_DUE} USING (carrier, id) WHERE carrier IN ('DL', 'UA', 'IZ')),
    months AS (
        SELECT carrier, date_trunc('month', day)::DATE AS month_start,
            coalesce(sum(due), 0)::DECIMAL(20, 2) AS earned,
            coalesce(sum(fee) FILTER (matches), 0)::DECIMAL(20, 2) AS billed,
            coalesce(sum(fee) FILTER (NOT matches), 0)::DECIMAL(20, 2) AS unmatched,
            {count_where('lacks_line')} AS unpriced
        FROM postings GROUP BY ALL)
    SELECT carrier, month_start, (sum(earned - billed) OVER so_far - earned + billed)::DECIMAL(20, 2) AS opening,
        earned, billed, (sum(earned - billed) OVER so_far)::DECIMAL(20, 2) AS closing, unmatched, unpriced
    FROM months WINDOW so_far AS (PARTITION BY carrier ORDER BY month_start)""")
