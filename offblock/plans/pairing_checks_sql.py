"""DuckDB SQL reference queries for the pairing checks."""

from offblock.operators.legs_sql import clean_text, count_where, build_statement

SUPERSEDED_LEGS = build_statement("""
    SELECT l.src_order, id, ad, k.src_order AS kept_src_order,
        CASE WHEN l.written IS NOT DISTINCT FROM k.written THEN 'repeat'
             WHEN l.std IS DISTINCT FROM k.std THEN 'retimed' ELSE 'revised' END AS kind,
        k.dly_wo_hndlg - l.dly_wo_hndlg AS net_change, k.std IS NULL AND l.std IS NOT NULL AS undated_winner
    FROM legs l JOIN current_legs k USING (id, ad) WHERE l.src_order <> k.src_order""")

UNPAIRED_LEGS = build_statement(
    """
    SELECT src_order, id, ad, carrier, station, std, problem
    FROM (SELECT *, 'no_departure' AS problem FROM current_arrivals ANTI JOIN current_departures USING (id)
          UNION ALL SELECT *, 'no_arrival' FROM current_departures ANTI JOIN current_arrivals USING (id)
          UNION ALL SELECT *, 'no_id' FROM legs WHERE id IS NULL AND ad IN ('A', 'D'))"""
)

ROTATION_CONFLICTS = build_statement(f"""
    SELECT id, carrier, sta, std, list_filter([
        CASE WHEN sta > std THEN 'schedule_order' END,
        CASE WHEN ata > atd THEN 'actual_order' END,
        CASE WHEN carrier_in <> carrier_out THEN 'carrier' END,
        CASE WHEN {clean_text('reg_in')} <> {clean_text('reg')} THEN 'aircraft' END,
        CASE WHEN dest_in <> origin THEN 'station' END
        ], lambda conflict: conflict IS NOT NULL) AS conflicts
    FROM rotations WHERE len(conflicts) > 0""")

REUSED_ROTATION_IDS = build_statement(f"""
    WITH marked AS (
        SELECT id, ad, std, std > lag(std) OVER (PARTITION BY id ORDER BY std) + INTERVAL 168 HOUR AS is_new
        FROM legs WHERE id IS NOT NULL AND std IS NOT NULL AND ad IN ('A', 'D')),
    numbered AS (SELECT *, 1 + {count_where('is_new')} OVER (PARTITION BY id ORDER BY std) AS visit_no FROM marked)
    SELECT id, visit_no, max(visit_no) OVER (PARTITION BY id) AS visits, min(std) AS first_std, max(std) AS last_std,
        {count_where("ad = 'A'")} AS arrivals, {count_where("ad = 'D'")} AS departures
    FROM numbered GROUP BY id, visit_no QUALIFY visits > 1""")

PAIR_BY_REGISTRATION = build_statement(
    f"""
    WITH known AS (SELECT * REPLACE ({clean_text('reg')} AS reg) FROM legs)
    SELECT d.src_order, d.carrier, d.station, d.reg, d.std,
        a.src_order AS arrival_src_order, a.id AS arrival_id, a.std AS sta
    FROM (SELECT * FROM known WHERE ad = 'D' AND id IS NULL) d
    LEFT JOIN (SELECT * FROM known WHERE ad = 'A') a
        ON a.reg = d.reg AND a.station = d.station AND a.std BETWEEN d.std - INTERVAL 24 HOUR AND d.std
    QUALIFY row_number() OVER (PARTITION BY d.src_order ORDER BY a.std DESC, a.src_order DESC) = 1"""
)

RELINKED_ROTATION_GROUPS = build_statement(f"""
    WITH RECURSIVE seen AS (
        SELECT DISTINCT id, ad, {clean_text('reg')} AS reg, std FROM legs WHERE id <> '0' AND ad IN ('A', 'D')),
    links AS (SELECT DISTINCT a.id, b.id AS other FROM seen a JOIN seen b USING (ad, reg, std) WHERE a.id <> b.id),
    reach AS (
        SELECT id, other FROM links UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other)
    SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id""")
