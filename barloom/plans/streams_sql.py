"""Batch equivalents of the streaming jobs' final tables in DuckDB SQL."""

from barloom.plans.ingest_sql import CLASSIFIED_LINES
from barloom.plans.inputs_sql import (
    ALL_BARS,
    CALENDAR_COLUMNS,
    FEATURE_COLUMNS,
    ON_TIME_BARS,
    clean_bars_sql,
    featured,
    finite_or_null_sql,
    forecast,
    usable,
)
from barloom.plans.monitoring_sql import daily_metrics_sql, monitored_rows_sql
from barloom.plans.serving_sql import FORECAST_REQUEST_BATCH, NORMALIZE_RESPONSES

STREAM_BAR_STORE = f"""
    SELECT ticker, bar_date,
        min(bar_id) AS first_bar_id, first({finite_or_null_sql("close_price")} ORDER BY bar_id) AS first_close,
        max(bar_id) AS last_bar_id, last({finite_or_null_sql("close_price")} ORDER BY bar_id) AS last_close,
        count(*) AS copies
    FROM price_bars GROUP BY ticker, bar_date"""

STREAM_BULK_FILES = f"""
    SELECT file_name, count(*) FILTER (verdict = 'skipped') AS skipped_lines,
        count(*) FILTER (verdict = 'rejected') AS rejected_lines,
        count(*) FILTER (verdict = 'accepted') AS accepted_lines,
        count(DISTINCT ticker) FILTER (verdict = 'accepted') AS tickers,
        min(bar_time::DATE) FILTER (verdict = 'accepted') AS first_date,
        max(bar_time::DATE) FILTER (verdict = 'accepted') AS last_date
    FROM ({CLASSIFIED_LINES}) GROUP BY file_name"""

STREAM_DAILY_COVERAGE = f"""
    SELECT bar_date, count(*) FILTER (timely) AS bars,
        count(DISTINCT ticker) FILTER (timely) AS tickers,
        bars - count({finite_or_null_sql("close_price")}) FILTER (timely) AS missing_closes,
        count(*) - bars AS late_bars
    FROM (SELECT *, fetched_at::DATE - bar_date <= 7 AS timely FROM price_bars)
    GROUP BY bar_date"""

STREAM_FEATURES = f"""
    SELECT ticker, bar_date, daily_return, {FEATURE_COLUMNS}, {CALENDAR_COLUMNS}
    FROM ({featured(clean_bars_sql(ON_TIME_BARS))})"""

STREAM_SCORE_REQUESTS = f"""
    SELECT * FROM ({FORECAST_REQUEST_BATCH}) WHERE request_no IN (
        SELECT request_no FROM forecast_requests
        QUALIFY coalesce(request_id, '') = ''
            OR request_no = min(request_no) OVER (PARTITION BY request_id))"""

_ANCHOR_LOOKBACK_BARS = f"""
    SELECT price_bars.* FROM price_bars
    JOIN (SELECT ticker, max(bar_date) AS anchor FROM ({usable(ALL_BARS)}) GROUP BY ticker)
        USING (ticker)
    WHERE anchor - bar_date BETWEEN 0 AND 97"""

STREAM_LATEST_FORECASTS = f"""
    SELECT ticker, step, anchor_date, forecast_date, predicted_return, predicted_close
    FROM ({forecast(_ANCHOR_LOOKBACK_BARS)})"""

STREAM_DRIFT_METRICS = daily_metrics_sql(
    f"FROM ({monitored_rows_sql(ON_TIME_BARS)}) WHERE bar_date > (SELECT max(bar_date) FROM baseline)"
)

STREAM_FORECAST_OUTCOMES = f"""
    SELECT response_no, record_no AS step, ticker, record_date AS forecast_date,
        close_price AS predicted_close, actual_close, close_price - actual_close AS close_error
    FROM ({NORMALIZE_RESPONSES})
    LEFT JOIN (
        SELECT ticker, bar_date AS record_date, arg_min(close_price, bar_id) AS actual_close
        FROM ({ON_TIME_BARS}) WHERE isfinite(close_price) GROUP BY ALL
    ) USING (ticker, record_date)
    WHERE section = 'forecast' AND ticker IS NOT NULL AND record_date IS NOT NULL"""
