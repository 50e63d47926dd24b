"""Reference SQL, in DuckDB's dialect, that states what several jobs must return.

The tests run these statements over the same tables and compare the results
with the Spark jobs. Fragments shared by many statements live here.
"""

# Raw time text to an instant: the accepted shapes, then a timestamp-with-zone cast.
TIME_TEXT_REGEX = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?"


def time_text_sql(expr: str) -> str:
    """SQL turning time text into an instant, NULL when it is not accepted.

    Text with an offset is cast with it; text without one is read as UTC, so the
    result does not depend on the session time zone.
    """
    return (
        f"(CASE WHEN NOT regexp_full_match({expr}, '{TIME_TEXT_REGEX}') THEN NULL "
        f"WHEN regexp_matches({expr}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN try_cast({expr} AS TIMESTAMPTZ) "
        f"ELSE try_cast({expr} AS TIMESTAMP) AT TIME ZONE 'UTC' END)"
    )


DECIMAL_TEXT_REGEX = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def decimal_text_sql(expr: str) -> str:
    """SQL reading trimmed decimal or exponent text as a double, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({expr}), '{DECIMAL_TEXT_REGEX}') "
        f"THEN try_cast(trim({expr}) AS DOUBLE) END)"
    )


def cents_sql(expr: str) -> str:
    """SQL rounding a double half away from zero to cents on its shortest decimal text."""
    return f"CAST(round(try_cast(CAST({expr} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE)"


def utc_day_sql(expr: str) -> str:
    """SQL for the UTC calendar day of an instant as yyyy-MM-dd."""
    return f"strftime(timezone('UTC', {expr}), '%Y-%m-%d')"


def exact_sum_sql(expr: str) -> str:
    """SQL for an exact sum of cent amounts returned as a double."""
    return f"CAST(sum(CAST({expr} AS DECIMAL(18,2))) AS DOUBLE)"


_ASCII = "".join(chr(c) for c in range(0x21, 0x7F) if chr(c) != "'")
_FULL_WIDTH = "".join(chr(ord(c) + 0xFEE0) for c in _ASCII)


def status_code_sql(expr: str) -> str:
    """SQL for the code a status rule is matched with: full-width letters as ASCII, no outer white space, upper case."""
    return f"upper(regexp_replace(translate({expr}, '{_FULL_WIDTH}', '{_ASCII}'), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"


# Silver from the relational feed.
DATABASE_SILVER_CTE = f"""
silver AS (
    SELECT order_id, customer_id, order_ts, {cents_sql('amount')} AS amount, status,
           'rdbms' AS source_system, {utc_day_sql('order_ts')} AS order_date, change_seq, channel
    FROM order_rows
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1
)"""

# Daily revenue over the relational silver.
DATABASE_GOLD_CTE = f"""
gold AS (
    SELECT order_date, {exact_sum_sql('amount')} AS daily_revenue FROM silver GROUP BY order_date
)"""

# Silver from partner file drops.
FILE_SILVER_CTE = f"""
file_silver AS (
    SELECT order_id, customer_id, {time_text_sql('order_ts')} AS order_ts,
           {cents_sql(decimal_text_sql('amount'))} AS amount, status,
           {utc_day_sql(time_text_sql('order_ts'))} AS order_date,
           landed_at, file_name, line_no
    FROM order_drops
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND {time_text_sql('order_ts')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)"""

# A body that is one JSON object with a data array (invalid JSON is never inspected).
GOOD_BODY_SQL = (
    "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' "
    "AND coalesce(json_type(body, '$.data') = 'ARRAY', false) END, false)"
)

# API records, one row per element of data in a good page.
API_RECORDS_CTE = f"""
api_good AS (
    SELECT page_id, try_cast(json_extract_string(body, '$.schema_version') AS INTEGER) AS schema_version,
           json_extract(body, '$.data') AS data
    FROM api_pages
    WHERE http_status = 200 AND {GOOD_BODY_SQL}
),
api_elems AS (
    SELECT page_id, schema_version, CAST(i + 1 AS INTEGER) AS record_no, json_extract(data, '$[' || i || ']') AS rec
    FROM api_good, range(CAST(json_array_length(data) AS BIGINT)) t(i)
),
api_records AS (
    SELECT page_id, record_no, schema_version,
           json_extract_string(rec, '$.order_id') AS order_id,
           json_extract_string(rec, '$.customer.id') AS customer_id,
           json_extract_string(rec, '$.customer.email') AS customer_email,
           json_extract_string(rec, '$.order_ts') AS order_ts_text,
           {decimal_text_sql("json_extract_string(rec, '$.amount')")} AS amount,
           json_extract_string(rec, '$.status') AS status,
           json_extract_string(rec, '$.channel') AS channel,
           {time_text_sql("json_extract_string(rec, '$.updated_at')")} AS updated_at,
           json_extract_string(rec, '$.props.coupon') AS coupon,
           try_cast(json_extract_string(rec, '$.props.lines') AS BIGINT) AS lines
    FROM api_elems
)"""

# Silver from API records.
API_SILVER_CTE = f"""
api_silver AS (
    SELECT order_id, customer_id, {time_text_sql('order_ts_text')} AS order_ts,
           {cents_sql('amount')} AS amount, status,
           {utc_day_sql(time_text_sql('order_ts_text'))} AS order_date, updated_at, page_id, record_no
    FROM api_records
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND {time_text_sql('order_ts_text')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY updated_at DESC NULLS LAST, page_id DESC, record_no DESC) = 1
)"""

# Daily revenue over the file-drop silver.
FILE_GOLD_SQL = f"""
WITH {FILE_SILVER_CTE.strip()}
SELECT order_date, {exact_sum_sql('amount')} AS daily_revenue FROM file_silver GROUP BY order_date
"""
