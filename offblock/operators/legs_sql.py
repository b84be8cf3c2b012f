"""Reference implementations of legs, rotations and master tables in plain DuckDB SQL.

The ``*_sql`` modules define each job's expected output as directly as possible, without optimizing for
scale and without sharing code or constants with the Spark implementation. The tests compare the two. This
module holds the SQL fragments shared by those modules.
"""

TEXT_FIELDS = (
    "id ad transport flt_type reg model mtow seats stand iata flt_n origin dest std_1 std_2 "
    "dly_1 dly_1_t dly_2 dly_2_t atd atot"
).split()
MISSING_TOKENS_SQL = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
HANDLING_CODES_SQL = "(12, 13, 15, 18, 31, 32, 33, 34, 35, 39, 52)"
IS_LATE = "coalesce(dly_real, 0) > 15"


def null_if_missing(text: str) -> str:
    return f"CASE WHEN {text} NOT IN {MISSING_TOKENS_SQL} THEN {text} END"


def trim_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def clean_text(text: str) -> str:
    return f"upper({trim_whitespace(text)})"


def parse_number(text: str) -> str:
    value = f"try_cast({trim_whitespace(text)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({trim_whitespace(text)}, '{pattern}') AND isfinite({value}) THEN {value} END"


def time(text: str) -> str:
    time_pattern = r"(?: (\d\d?):(\d\d)(?::(\d\d))?)?$"
    day_first = rf"regexp_extract(t, '^(\d\d?)[/.-](\d\d?)[/.-](\d\d|\d{{4}}){time_pattern}', ['d', 'm', 'y', 'h', 'i', 's'])"
    year_first = rf"regexp_extract(t, '^(\d{{4}})-(\d\d?)-(\d\d?){time_pattern}', ['y', 'm', 'd', 'h', 'i', 's'])"
    timestamp_expr = """CASE WHEN p.y NOT IN ('', '0000') AND ('0' || p.h)::INT < 24 AND ('0' || p.i)::INT < 60
        AND ('0' || p.s)::INT < 60 THEN try_cast(lpad(p.y, 4, '20') || '-' || p.m || '-' || p.d AS DATE)
        + to_seconds(('0' || p.h)::INT * 3600 + ('0' || p.i)::INT * 60 + ('0' || p.s)::INT) END"""
    candidates = ", ".join(
        f"list_transform([{parts}], lambda p: {timestamp_expr})[1]"
        for parts in (day_first, year_first)
    )
    return f"list_transform([{trim_whitespace(text)}], lambda t: coalesce({candidates}))[1]"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def round_half_even(value: str) -> str:
    return f"round_even(({value})::DOUBLE, 0)::BIGINT"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def first_digits(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '[0-9]+') AS BIGINT)"


def select_latest(table: str, keys: str, where: str = "true") -> str:
    return f"""(SELECT * FROM {table} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY std DESC NULLS FIRST, src_order DESC) = 1)"""


def nullify_missing_tokens(table: str) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'{null_if_missing(name)} AS {name}' for name in TEXT_FIELDS)}) FROM {table})"


def select_legs(table: str) -> str:
    return f"""(
    WITH typed AS (
        SELECT * REPLACE ({clean_text('ad')} AS ad, {clean_text('transport')} AS transport,
                {clean_text('flt_type')} AS flt_type, {time('atd')} AS atd),
            {time(f"{trim_whitespace('std_1')} || ' ' || {trim_whitespace('std_2')}")} AS std, {clean_text('iata')} AS carrier,
            {parse_number('dly_1')} AS number_1, coalesce({parse_number('dly_1_t')}, 0) AS minutes_1,
            {parse_number('dly_2')} AS number_2, coalesce({parse_number('dly_2_t')}, 0) AS minutes_2,
            struct_pack({', '.join(TEXT_FIELDS)}) AS written
        FROM {nullify_missing_tokens(table)}
    ), measured AS (
        SELECT * REPLACE (
                CASE ad WHEN 'P' THEN 'D' ELSE ad END AS ad,
                CASE WHEN transport IN ('PASSEGGERI', 'SCALO TECNICO', 'VARI') THEN 'PASSENGERS'
                     WHEN transport IN ('CARGO', 'POSTALE') THEN 'FREIGHTER' ELSE transport END AS transport,
                CASE WHEN flt_type = 'LINEA' THEN 'SCHEDULE' WHEN flt_type = 'BIS' THEN 'EXTRA'
                     WHEN flt_type = 'STATO' THEN 'STATE' WHEN flt_type = 'VOLO TECNICO' THEN 'TECHNICAL'
                     WHEN flt_type IN ('POSIZIONAMENTO', 'FERRY/POSIZIONAMENTO', 'FERRY / POSIZIONAMENTO',
                                       'FERRY-POSIZIONAMENTO') THEN 'FERRY' ELSE flt_type END AS flt_type),
            CASE WHEN ad IN ('D', 'P') THEN origin WHEN ad = 'A' THEN dest END AS station,
            date_trunc('month', std)::DATE AS month_start,
            CASE WHEN number_1 = floor(number_1) THEN try_cast(number_1 AS BIGINT) END AS code_1,
            CASE WHEN number_2 = floor(number_2) THEN try_cast(number_2 AS BIGINT) END AS code_2,
            CASE WHEN number_1 IN {HANDLING_CODES_SQL} THEN minutes_1 ELSE 0 END AS handling_1,
            CASE WHEN number_2 IN {HANDLING_CODES_SQL} THEN minutes_2 ELSE 0 END AS handling_2,
            CASE WHEN atd > std THEN {round_half_even(seconds_between('std', 'atd') + ' / 60')} END AS dly_real,
            CASE WHEN atd >= std THEN 0 ELSE {round_half_even(seconds_between('atd', 'std') + ' / 60')} END AS adv_in
        FROM typed
    )
    SELECT *, {round_half_even('greatest(coalesce(dly_real, 0) - handling_1 - handling_2, 0)')} AS dly_wo_hndlg
    FROM measured)"""


def join_legs(
    arrivals: str, departures: str, join_type: str, on: str = "true", lead: str = "d"
) -> str:
    return f"""(
    SELECT {lead}.id, {lead}.carrier, {lead}.carrier AS iata,
        a.carrier AS carrier_in, a.transport AS transport_a, a.flt_type AS flt_type_a, a.flt_n AS flt_n_in,
        a.reg AS reg_in, a.dest AS dest_in, a.std AS sta, a.atd AS ata, a.adv_in, a.dly_real AS dly_in,
        d.carrier AS carrier_out, d.transport AS transport_d, d.flt_type AS flt_type_d, d.flt_n AS flt_n_out,
        d.* EXCLUDE (id, carrier, iata, adv_in),
        a.ad IS NOT NULL AS has_arrival, d.ad IS NOT NULL AS has_departure
    FROM {departures} d {join_type} JOIN {arrivals} a ON a.id IS NOT DISTINCT FROM d.id AND {on})"""


def join_same_carrier_legs(legs: str, join_type: str = "INNER") -> str:
    arrivals, departures = (
        select_latest(legs, "carrier, id", f"ad = '{direction}'") for direction in "AD"
    )
    return join_legs(arrivals, departures, join_type, "a.carrier = d.carrier")


def join_from_departures(legs: str) -> str:
    return join_legs(
        select_latest(legs, "id", "ad = 'A'"),
        select_latest(legs, "carrier, id", "ad = 'D'"),
        "LEFT",
    )


def join_from_arrivals(legs: str) -> str:
    return join_legs(
        select_latest(legs, "carrier, id", "ad = 'A'"),
        select_latest(legs, "id", "ad = 'D'"),
        "RIGHT",
        lead="a",
    )


def select_monthly_master(month: int) -> str:
    departure_filter = f"ad = 'D' AND month(std) = {month}"
    return f"(SELECT * FROM legs WHERE {departure_filter} OR ad = 'A' AND id IN (SELECT id FROM legs WHERE {departure_filter}))"


def build_statement(query: str, movements: str = "movements") -> str:
    """Wrap the query in a complete statement that defines the shared CTEs it can reference."""
    return f"""
    WITH legs AS MATERIALIZED {select_legs(movements)},
    current_legs AS {select_latest('legs', 'id, ad', "id IS NOT NULL AND ad IN ('A', 'D')")},
    current_arrivals AS (SELECT * FROM current_legs WHERE ad = 'A'),
    current_departures AS (SELECT * FROM current_legs WHERE ad = 'D'),
    flown AS (SELECT * FROM current_departures WHERE std IS NOT NULL AND atd IS NOT NULL),
    rotations AS {join_legs('current_arrivals', 'current_departures', 'INNER')},
    master AS {select_monthly_master(3)},
    feed AS {select_legs('(SELECT DISTINCT * FROM movement_feed)')},
    messages AS (
        SELECT * FROM feed
        WHERE msg_type IN ('SET', 'CANCEL') AND sent_at IS NOT NULL AND id IS NOT NULL AND ad IN ('A', 'D')),
    newest AS (
        SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY id, ad ORDER BY sent_at DESC, msg_id DESC) = 1),
    presets AS (SELECT *, {clean_text(null_if_missing('iata'))} AS carrier FROM report_presets)
    SELECT * FROM ({query})"""


def ua_percent(minutes: str) -> str:
    return f"""CASE WHEN {minutes} > 240 THEN 100 WHEN {minutes} > 180 THEN 50 WHEN {minutes} > 120 THEN 25
        WHEN {minutes} > 60 THEN 15 ELSE 0 END"""


def iz_percent(minutes: str) -> str:
    return f"CASE WHEN {minutes} > 180 THEN 45 WHEN {minutes} > 120 THEN 30 WHEN {minutes} > 90 THEN 20 ELSE 0 END"


DL_PERCENT = """CASE WHEN dly_real > 180 AND hour(atd) BETWEEN 7 AND 21
    THEN (CASE WHEN flt_type_a = 'FERRY' OR flt_type_d = 'FERRY' THEN 15 ELSE 30 END) ELSE 0 END"""


def priced(rotations: str) -> str:
    return f"""(
    SELECT carrier, id, std,
        CASE WHEN carrier = 'UA' AND has_arrival THEN {ua_percent('adv_in')} ELSE 0 END AS pct_in,
        CASE WHEN carrier = 'DL' AND has_arrival THEN {DL_PERCENT}
             WHEN carrier = 'UA' AND has_arrival THEN {ua_percent('dly_wo_hndlg')}
             WHEN carrier = 'IZ' THEN {iz_percent('dly_wo_hndlg')} ELSE 0 END AS pct_out
    FROM {rotations})"""


def select_ledger(legs: str, offset_minutes: int = 0) -> str:
    billable_filter = "carrier IN ('DL', 'UA', 'IZ') AND id IS NOT NULL AND (ad = 'A' OR std IS NOT NULL)"
    shifted_columns = ", ".join(
        f"{name} + {offset_minutes} AS {name}"
        for name in ("dly_real", "dly_wo_hndlg", "adv_in")
    )
    return priced(
        join_same_carrier_legs(
            f"(SELECT * REPLACE ({shifted_columns}) FROM {legs} WHERE {billable_filter})",
            "LEFT",
        )
    )


def split_export_fields(table: str = "export_lines") -> str:
    """Select the non-blank lines with their unquoted ``fields`` and their file's ``header_fields`` count."""
    raw_fields = r"""regexp_extract_all(chr(9) || raw_line, '\t("(?:[^"]|"")*"[^\t]*|[^\t]*)', 1)"""
    unquoted_field = (
        """CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    )
    return f"""(
    SELECT *, line_no > min(line_no) OVER file AS is_data, arg_min(len(fields), line_no) OVER file AS header_fields
    FROM (SELECT *, list_transform({raw_fields}, lambda f: {unquoted_field}) AS fields
          FROM {table} WHERE {trim_whitespace('raw_line')} <> '')
    WINDOW file AS (PARTITION BY export_id))"""
