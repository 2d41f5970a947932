"""The feature queries in DuckDB SQL."""

from barloom.plans import inputs_sql
from barloom.plans.inputs_sql import (
    ALL_BARS,
    CALENDAR_COLUMNS,
    FEATURE_COLUMNS,
    MATRICES,
    SERVING_BARS,
    SPLIT_BARS,
    TARGET_COLUMNS,
    ema_sql,
    clean_bars_sql,
    featured,
    indicators_sql,
    supervised,
)

_CLEAN_BARS = clean_bars_sql(ALL_BARS)
_INDICATORS = indicators_sql(_CLEAN_BARS)
_RECURSIVE_COLUMNS = "ema_12, ema_26, macd, macd_signal, macd_hist"
_QUALIFY_LATEST = "QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)"

RETURN_LAGS = f"""
    SELECT ticker, bar_date, daily_return, return_lag1, return_lag2, return_lag3
    FROM ({_INDICATORS})"""

SIMPLE_MOVING_AVERAGES = f"SELECT ticker, bar_date, sma_10, sma_50 FROM ({_INDICATORS})"

EMA_MACD = f"SELECT ticker, bar_date, {_RECURSIVE_COLUMNS} FROM ({_INDICATORS})"

BOLLINGER_BANDS = f"""
    SELECT ticker, bar_date, bb_middle, bb_std, bb_upper, bb_lower, bb_width FROM ({_INDICATORS})"""

RSI_AND_ROC = f"SELECT ticker, bar_date, rsi_14, roc_10 FROM ({_INDICATORS})"

CALENDAR_TERMS = (
    f"SELECT DISTINCT bar_date, {inputs_sql.CALENDAR_TERMS} FROM price_bars"
)

FEATURE_PANEL = f"""
    SELECT ticker, bar_date, daily_return, {FEATURE_COLUMNS}, {CALENDAR_COLUMNS} FROM ({featured(_CLEAN_BARS)})"""

_EVENT_SERIES = """
    SELECT event_type, value AS price,
        row_number() OVER (PARTITION BY event_type ORDER BY ts, event_id, value) AS seq_no
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)"""

EMA_LONG_SERIES = f"""
    SELECT event_type, seq_no, price, ema_12, ema_26, macd, macd_signal
    FROM ({ema_sql(_EVENT_SERIES, "event_type", "price")})"""

_FETCHED_EARLIER = f"{ALL_BARS} WHERE fetched_at < '2025-06-23'"

FEATURE_STORE_REFRESH = f"""
    WITH refreshed AS MATERIALIZED ({FEATURE_PANEL}),
    at_start AS MATERIALIZED (
        SELECT ticker, bar_date, true AS was_stored FROM ({featured(clean_bars_sql(_FETCHED_EARLIER))}))
    SELECT ticker, bar_date, was_stored IS NULL AS is_new, daily_return, {FEATURE_COLUMNS}, {CALENDAR_COLUMNS}
    FROM refreshed LEFT JOIN at_start USING (ticker, bar_date)"""

SERVING_FEATURE_SKEW = f"""
    WITH served AS (
        FROM (SELECT ticker, bar_date, {_RECURSIVE_COLUMNS}
              FROM ({supervised(clean_bars_sql(SERVING_BARS))}) {_QUALIFY_LATEST})
        UNPIVOT (serving_value FOR feature_name IN ({_RECURSIVE_COLUMNS}))),
    history AS (FROM ({FEATURE_PANEL}) UNPIVOT (history_value FOR feature_name IN ({_RECURSIVE_COLUMNS})))
    SELECT ticker, feature_name, bar_date AS origin_date, serving_value, history_value,
        serving_value - history_value AS gap
    FROM served JOIN history USING (ticker, bar_date, feature_name)"""

SUPERVISED_PANEL = f"""
    SELECT ticker, bar_date, {FEATURE_COLUMNS}, {CALENDAR_COLUMNS}, {TARGET_COLUMNS} FROM ({supervised(_CLEAN_BARS)})"""

NEXT_DAY_TARGETS = f"""
    SELECT ticker, bar_date,
        {", ".join(f"lead(daily_return, {k}) OVER series AS y_step_{k}" for k in range(1, 6))},
        lead(bar_date, 5) OVER series AS last_target_date
    FROM ({_CLEAN_BARS}) WINDOW series AS (PARTITION BY ticker ORDER BY bar_date)
    QUALIFY y_step_5 IS NOT NULL"""

TRAINING_MATRICES = f"""
    SELECT ticker, bar_date, side, {FEATURE_COLUMNS}, {CALENDAR_COLUMNS}, {TARGET_COLUMNS} FROM ({MATRICES})"""

UNCLIPPED_MATRICES = f"""
    SELECT ticker, bar_date, side, {FEATURE_COLUMNS}, {CALENDAR_COLUMNS}, {TARGET_COLUMNS}
    FROM ({supervised(clean_bars_sql(SPLIT_BARS, "ticker, side"), "ticker, side")})"""


def _standardize_sql(column: str) -> str:
    if column in ("bb_std", "bb_width", "rsi_14"):
        return column
    mean = f"avg({column}) FILTER (side = 'train') OVER ()"
    stddev = f"stddev_pop({column}) FILTER (side = 'train') OVER ()"
    return f"({column} - coalesce({mean}, 0)) / if({stddev} >= 1e-12, {stddev}, 1) AS {column}"


SCALED_FEATURES = f"""
    SELECT ticker, bar_date, side, {", ".join(_standardize_sql(n.strip()) for n in FEATURE_COLUMNS.split(","))}
    FROM ({MATRICES})"""

ALIGN_MODEL_FEATURES = f"""
    WITH newest AS MATERIALIZED (FROM ({FEATURE_PANEL}) {_QUALIFY_LATEST}),
    built AS (FROM newest UNPIVOT (feature_value FOR feature_name IN ({FEATURE_COLUMNS}, {CALENDAR_COLUMNS}))),
    wanted AS (
        SELECT model_id, ticker, generate_subscripts(feature_names, 1)::INT AS input_no,
            unnest(feature_names) AS feature_name, bar_date
        FROM model_bundles, newest)
    SELECT wanted.*, feature_value FROM wanted LEFT JOIN built USING (ticker, feature_name)"""
