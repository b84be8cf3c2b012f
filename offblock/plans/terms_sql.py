"""DuckDB reference queries for the contract terms jobs."""

from offblock.operators.legs_sql import (
    clean_text,
    count_where,
    iz_percent,
    null_if_missing,
    build_statement,
    ua_percent,
)

CONTRACT_TIER_RATING = build_statement(
    f"""
    SELECT id, m.metric, carrier, std, minutes, tier_id, pct
    FROM (SELECT id, carrier, std, 'gross' AS metric, dly_real AS minutes FROM current_departures
          UNION ALL SELECT id, carrier, std, 'net', dly_wo_hndlg FROM current_departures
          UNION ALL SELECT id, carrier, std, 'early', adv_in FROM current_arrivals) m
    JOIN contract_tiers t ON carrier = {clean_text(null_if_missing('t.iata'))} AND m.metric = t.metric
    WHERE minutes > above_minutes AND std::DATE >= valid_from AND (valid_to IS NULL OR std::DATE < valid_to)
    QUALIFY row_number() OVER (
        PARTITION BY id, m.metric ORDER BY valid_from DESC, above_minutes DESC, tier_id DESC) = 1"""
)

SURCHARGES_LOST_TO_HANDLING = build_statement(f"""
    SELECT carrier, station, month_start, count(*) AS departures,
        sum(gross)::BIGINT AS gross_points, sum(net)::BIGINT AS net_points,
        {count_where('net < gross')} AS lowered, {count_where('net < gross AND net = 0')} AS waived
    FROM (SELECT *, if(carrier = 'UA', {ua_percent('dly_real')}, {iz_percent('dly_real')}) AS gross,
              if(carrier = 'UA', {ua_percent('dly_wo_hndlg')}, {iz_percent('dly_wo_hndlg')}) AS net
          FROM flown WHERE carrier IN ('UA', 'IZ'))
    GROUP BY ALL""")

THRESHOLD_SENSITIVITY = build_statement(f"""
    SELECT carrier, threshold,
        {count_where("ad = 'D'")} AS departures, {count_where("ad = 'A'")} AS arrivals,
        {count_where("ad = 'D' AND dly_real >= threshold")} AS gross_flagged,
        {count_where("ad = 'D' AND dly_wo_hndlg >= threshold")} AS net_flagged,
        {count_where("ad = 'A' AND adv_in >= threshold")} AS early_flagged
    FROM (SELECT *, unnest(range(15, 241, 15))::INT AS threshold FROM current_legs WHERE carrier IS NOT NULL)
    GROUP BY ALL""")
