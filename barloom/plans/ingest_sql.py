"""The ingest queries in DuckDB SQL."""

from barloom.plans.inputs_sql import SPLIT_BARS, finite_or_null_sql

_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 8)
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    rf"\d{{4}}-\d\d-\d\d( {_HOUR_MINUTE_PATTERN}:[0-5]\d[+-]{_HOUR_MINUTE_PATTERN})?"
)
_PRICE_PATTERN = r"|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

CLASSIFIED_LINES = f"""
    WITH split AS (
        SELECT *, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
        FROM dump_lines)
    SELECT line_id, file_name, fields[8] AS ticker,
        try_cast(fields[1][:19] AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(fields[1][20] || '1' AS INT)
            * (try_cast(fields[1][21:22] AS INT) * 60 + try_cast(fields[1][24:25] AS INT)), 0))
            AS bar_time,
        nullif(try_cast(fields[2] AS DOUBLE), 'NaN') AS open_price,
        nullif(try_cast(fields[3] AS DOUBLE), 'NaN') AS high_price,
        nullif(try_cast(fields[4] AS DOUBLE), 'NaN') AS low_price,
        nullif(try_cast(fields[5] AS DOUBLE), 'NaN') AS close_price,
        try_cast(fields[6] AS BIGINT) AS volume,
        nullif(fields[7], '') AS company,
        modified_at::DATE AS access_date,
        CASE WHEN line_text IN ('', 'Date,Open,High,Low,Close,Volume,Company,Ticker') THEN 'skipped'
            WHEN regexp_full_match(line_text, '{_CSV_RECORD_PATTERN}')
                AND regexp_full_match(fields[1], '{_TIMESTAMP_PATTERN}') AND bar_time IS NOT NULL
                AND list_bool_and([regexp_full_match(f, '{_PRICE_PATTERN}') FOR f IN fields[2:5]])
                AND (fields[6] = '' OR regexp_full_match(fields[6], '[+-]?[0-9]+')
                    AND volume IS NOT NULL)
                AND ticker <> '' THEN 'accepted'
            ELSE 'rejected' END AS verdict
    FROM split"""

INGEST_BULK_CSV = f"""
    SELECT * EXCLUDE (file_name, verdict) FROM ({CLASSIFIED_LINES}) WHERE verdict = 'accepted'"""

INGEST_TICKER_FETCH = """
    SELECT *, 100 * count(*) FILTER (failed) OVER () / count(*) OVER () AS fail_pct,
        fail_pct <= 10 AS accepted
    FROM (
        SELECT ticker, count(bar_id) AS bars, min(bar_date) AS first_date,
            max(bar_date) AS last_date, bars = 0 AS failed
        FROM (SELECT DISTINCT ticker FROM ticker_universe)
        LEFT JOIN (FROM price_bars WHERE bar_date BETWEEN '2021-06-28' AND '2025-06-29')
            USING (ticker)
        GROUP BY ticker)"""

PREPARE_BASE_DATA = f"""
    SELECT bar_id, ticker, bar_date, {finite_or_null_sql("close_price")} AS close_price, side
    FROM ({SPLIT_BARS})"""

ARCHIVE_TICKER_SAMPLE = f"""
    SELECT unnest(['parquet', 'csv']) AS file_format, bar_id,
        'feed_Access_2025-06-30_Tickers_QUVEX.XQ-ZORMI.XQ_from_2020-06-30' AS sample_name,
        ticker, bar_date,
        {finite_or_null_sql("open_price")} AS open_price, {finite_or_null_sql("high_price")} AS high_price,
        {finite_or_null_sql("low_price")} AS low_price, {finite_or_null_sql("close_price")} AS close_price, volume
    FROM price_bars WHERE ticker IN ('QUVEX.XQ', 'ZORMI.XQ') AND bar_date >= '2020-06-30'"""

_BOTH_SOURCES = f"""
    SELECT 'feed' AS source_name, bar_id, ticker, bar_date, close_price FROM price_bars
    UNION ALL
    SELECT 'bulk', line_id, ticker, bar_time::DATE, close_price FROM ({INGEST_BULK_CSV})"""

LOAD_RAW_CACHED = f"""
    WITH loads AS (
        SELECT source_name, unnest([DATE '2025-06-30', DATE '2025-07-01']) AS run_date,
            unnest(['fetched', 'cached']) AS outcome
        FROM (VALUES ('feed'), ('bulk')) AS sources(source_name))
    SELECT loads.*, DATE '2025-06-30' AS access_date, count(bar_id) AS bars,
        count(DISTINCT ticker) AS tickers, bars - count({finite_or_null_sql("close_price")}) AS missing_closes,
        min(bar_date) AS first_date, max(bar_date) AS last_date
    FROM loads LEFT JOIN ({_BOTH_SOURCES}) USING (source_name)
    GROUP BY source_name, run_date, outcome
    UNION ALL BY NAME
    SELECT DISTINCT 'other' AS source_name, run_date, 'unknown_source' AS outcome FROM loads"""

MERGE_BAR_SOURCES = f"""
    SELECT ticker, bar_date, max(bars.source_name) AS source_name,
        first(bars.close_price ORDER BY bars.source_name DESC, bar_id) AS close_price,
        count(*) FILTER (bars.source_name = 'feed') AS feed_rows,
        count(*) FILTER (bars.source_name = 'bulk') AS bulk_rows,
        min(bars.close_price) AS min_close, max(bars.close_price) AS max_close
    FROM ({_BOTH_SOURCES}) AS bars WHERE isfinite(bars.close_price) GROUP BY ticker, bar_date"""

MISSING_VALUE_SHARES = f"""
    SELECT bar_date, column_name, count(*) AS row_count, count(DISTINCT ticker) AS tickers,
        row_count - count({finite_or_null_sql("value")}) AS missing_count,
        missing_count / row_count AS missing_share
    FROM (SELECT * REPLACE (volume::DOUBLE AS volume) FROM price_bars)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (open_price, high_price, low_price, close_price, volume))
    GROUP BY bar_date, column_name"""

UPSERT_BAR_STORE = """
    SELECT ticker, bar_date, bar_id, close_price, volume,
        CASE bar_id = max(bar_id) FILTER (fetched_at < '2025-06-07') OVER copies
            WHEN true THEN 'kept' WHEN false THEN 'updated' ELSE 'inserted' END AS change_kind
    FROM price_bars WHERE isfinite(close_price)
    WINDOW copies AS (PARTITION BY ticker, bar_date)
    QUALIFY bar_id = max(bar_id) OVER copies"""

EXPIRE_RAW_DATA = f"""
    SELECT *, if(env <> 'test' AND access_date = max(access_date) OVER (), 0, rows_before)
        AS rows_after
    FROM (
        SELECT unnest(['test', 'dev', 'prod']) AS env, access_date, count(*) AS rows_before
        FROM ({INGEST_BULK_CSV}) GROUP BY access_date)"""
