"""DuckDB SQL reference queries for the data quality jobs."""

from offblock.operators import legs_sql as sql
from offblock.operators.legs_sql import (
    clean_text,
    count_where,
    parse_number,
    build_statement,
)

EXPORT_FILE_AUDIT = f"""
    WITH filled AS {sql.split_export_fields()},
    first_sent AS (SELECT raw_line, min(export_id) AS first_id FROM filled WHERE is_data GROUP BY ALL)
    SELECT export_id, coalesce(max(header_fields), 0)::INT AS header_fields,
        coalesce(max(header_fields), 0) >= 64 AS accepted,
        {count_where('is_data')} AS data_lines, {count_where('fields IS NULL')} AS blank_lines,
        {count_where('is_data AND len(fields) < header_fields')} AS short_lines,
        {count_where('is_data AND len(fields) > header_fields')} AS long_lines,
        {count_where('is_data AND first_id < export_id')} AS resent_lines
    FROM export_lines LEFT JOIN filled USING (export_id, line_no, raw_line) LEFT JOIN first_sent USING (raw_line)
    GROUP BY export_id"""

MOVEMENT_QUARANTINE = build_statement(f"""
    SELECT src_order, id, list_filter([
        CASE WHEN id IS NULL THEN 'no_id' END,
        CASE WHEN coalesce(ad, '') NOT IN ('A', 'D') THEN 'bad_direction' END,
        CASE WHEN coalesce(carrier, '') = '' THEN 'no_carrier' END,
        CASE WHEN std IS NULL THEN 'bad_std' END,
        CASE WHEN written.atd IS NOT NULL AND atd IS NULL THEN 'bad_atd' END,
        CASE WHEN dly_1_t IS NOT NULL AND coalesce({parse_number('dly_1_t')}, -1) < 0
               OR dly_2_t IS NOT NULL AND coalesce({parse_number('dly_2_t')}, -1) < 0 THEN 'bad_minutes' END
        ], lambda reason: reason IS NOT NULL) AS reasons
    FROM legs WHERE len(reasons) > 0""")

FIELD_PROFILE = " UNION ALL ".join(f"""(
    WITH tally AS (SELECT {name} AS v, count(*) AS n FROM movements WHERE {name} NOT IN {sql.MISSING_TOKENS_SQL} GROUP BY 1)
    SELECT '{name}' AS field,
        (SELECT count(*) FROM movements WHERE {name} IS NULL) AS null_rows,
        (SELECT count(*) FROM movements WHERE {name} IN {sql.MISSING_TOKENS_SQL}) AS token_rows,
        count(*) AS distinct_values, max(length(v))::INT AS max_length,
        first(v ORDER BY n DESC, v) AS top_value, coalesce(max(n), 0) AS top_rows
    FROM tally)""" for name in sql.TEXT_FIELDS)

UNMAPPED_VOCABULARY = build_statement("""
    SELECT field, term, count(*) AS legs, count(DISTINCT carrier) AS carriers,
        min(std) AS first_std, max(std) AS last_std
    FROM (SELECT 'ad' AS field, ad AS term, * FROM legs WHERE ad NOT IN ('A', 'D')
          UNION ALL SELECT 'transport', transport, * FROM legs WHERE transport NOT IN ('PASSENGERS', 'FREIGHTER')
          UNION ALL SELECT 'flt_type', flt_type, * FROM legs
          WHERE flt_type NOT IN ('SCHEDULE', 'EXTRA', 'STATE', 'TECHNICAL', 'FERRY'))
    GROUP BY ALL""")

AIRCRAFT_DATA_CONFLICTS = build_statement(
    f"""
    WITH seen AS (
        SELECT src_order, unnest(['model', 'mtow', 'seats']) AS field, replace({clean_text('reg')}, '-', '') AS aircraft,
            unnest([{clean_text('model')}, {clean_text('mtow')}, {clean_text('seats')}]) AS found
        FROM legs),
    usual AS (
        SELECT aircraft, field, first(found ORDER BY n DESC, found) AS usual, max(n) AS usual_rows,
            sum(n)::BIGINT AS known_rows
        FROM (SELECT aircraft, field, found, count(*) AS n FROM seen WHERE found IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)
    SELECT * FROM seen JOIN usual USING (aircraft, field) WHERE aircraft <> '' AND found <> usual.usual"""
)
