"""Shared SQL fragments and query builders for DuckDB.

These reference implementations favor simplicity, using recursive CTEs and exhaustive comparisons,
and are independent of the Spark code. Each query builder takes a query and returns a new one.
"""

FEATURE_COLUMNS = """
    return_lag1, return_lag2, return_lag3, sma_10, sma_50, ema_12, ema_26, macd, macd_signal,
    macd_hist, bb_middle, bb_std, bb_upper, bb_lower, bb_width, rsi_14, roc_10"""
CALENDAR_COLUMNS = "month_sin, month_cos, week_sin, week_cos"
TARGET_COLUMNS = "y_step_1, y_step_2, y_step_3, y_step_4, y_step_5"
PREDICTION_COLUMNS = "pred_step_1, pred_step_2, pred_step_3, pred_step_4, pred_step_5"

CALENDAR_TERMS = """
    sin(2 * pi() * (day(bar_date) - 1) / day(last_day(bar_date))) AS month_sin,
    cos(2 * pi() * (day(bar_date) - 1) / day(last_day(bar_date))) AS month_cos,
    sin(2 * pi() * (isodow(bar_date) - 1) / 7) AS week_sin,
    cos(2 * pi() * (isodow(bar_date) - 1) / 7) AS week_cos"""

ALL_BARS = "SELECT * FROM price_bars"
ON_TIME_BARS = f"{ALL_BARS} WHERE fetched_at::DATE - bar_date <= 7"
SERVING_BARS = f"{ALL_BARS} WHERE bar_date BETWEEN '2025-03-24' AND '2025-06-29'"
SPLIT_BARS = """
    WITH taken AS (SELECT * FROM price_bars WHERE bar_date >= '2020-06-30')
    SELECT *, if(dense_rank() OVER (ORDER BY bar_date)
                 <= (SELECT count(DISTINCT bar_date) * 8 // 10 FROM taken), 'train', 'test') AS side
    FROM taken"""
TRAIN_BARS = f"SELECT * FROM ({SPLIT_BARS}) WHERE side = 'train'"


def finite_or_null_sql(expr: str) -> str:
    """Build an expression that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def usable(bars: str, by: str = "ticker") -> str:
    """Deduplicate bars, keeping the lowest ``bar_id``, then filter to finite close prices."""
    return f"""
        SELECT {by}, bar_date, close_price FROM ({bars})
        QUALIFY row_number() OVER (PARTITION BY {by}, bar_date ORDER BY bar_id) = 1
            AND isfinite(close_price)"""


def clean_bars_sql(bars: str, by: str = "ticker") -> str:
    """Add daily returns to the usable bars and drop rows with a null return."""
    return f"""
        FROM (
            SELECT *, close_price / nullif(lag(close_price) OVER series, 0) - 1 AS daily_return
            FROM ({usable(bars, by)}) WINDOW series AS (PARTITION BY {by} ORDER BY bar_date))
        WHERE daily_return IS NOT NULL"""


def ema_sql(numbered_rows: str, by: str, price_col: str) -> str:
    """Add EMAs and MACD to rows numbered by ``seq_no``, using a recursive CTE."""
    fast_ema = f"(2 / 13 * {price_col} + 11 / 13 * ema_12)"
    slow_ema = f"(2 / 27 * {price_col} + 25 / 27 * ema_26)"
    return f"""
        WITH RECURSIVE numbered AS MATERIALIZED ({numbered_rows}),
        smoothed AS (
            SELECT {by}, seq_no, {price_col} AS ema_12, {price_col} AS ema_26, 0::DOUBLE AS macd_signal
            FROM numbered WHERE seq_no = 1
            UNION ALL
            SELECT {by}, seq_no, {fast_ema}, {slow_ema}, 0.2 * ({fast_ema} - {slow_ema}) + 0.8 * macd_signal
            FROM (SELECT * REPLACE (seq_no + 1 AS seq_no) FROM smoothed)
            JOIN numbered USING ({by}, seq_no))
        SELECT *, ema_12 - ema_26 AS macd FROM numbered JOIN smoothed USING ({by}, seq_no)"""


def indicators_sql(clean_rows: str, by: str = "ticker") -> str:
    """Add lags, technical indicators and calendar terms to each clean row."""
    numbered_rows = f"""
        SELECT *, row_number() OVER series AS seq_no,
            close_price - lag(close_price) OVER series AS change
        FROM ({clean_rows}) WINDOW series AS (PARTITION BY {by} ORDER BY bar_date)"""
    return f"""
        SELECT *, macd - macd_signal AS macd_hist,
            bb_middle + 2 * bb_std AS bb_upper, bb_middle - 2 * bb_std AS bb_lower,
            ((bb_middle + 2 * bb_std) - (bb_middle - 2 * bb_std)) / nullif(bb_middle, 0)
                AS bb_width,
            if(seq_no > 14, 100 * rises / nullif(rises + falls, 0), NULL) AS rsi_14,
            {CALENDAR_TERMS}
        FROM (
            SELECT *,
                lag(daily_return, 1) OVER series AS return_lag1,
                lag(daily_return, 2) OVER series AS return_lag2,
                lag(daily_return, 3) OVER series AS return_lag3,
                if(seq_no >= 10, avg(close_price) OVER (series ROWS 9 PRECEDING), NULL) AS sma_10,
                if(seq_no >= 50, avg(close_price) OVER (series ROWS 49 PRECEDING), NULL) AS sma_50,
                if(seq_no >= 20, avg(close_price) OVER band, NULL) AS bb_middle,
                if(seq_no >= 20, list_stddev_samp(list(close_price) OVER band), NULL) AS bb_std,
                sum(greatest(change, 0)) OVER (series ROWS 13 PRECEDING) AS rises,
                sum(greatest(-change, 0)) OVER (series ROWS 13 PRECEDING) AS falls,
                close_price / nullif(lag(close_price, 10) OVER series, 0) - 1 AS roc_10
            FROM ({ema_sql(numbered_rows, by, "close_price")})
            WINDOW series AS (PARTITION BY {by} ORDER BY bar_date),
                band AS (PARTITION BY {by} ORDER BY bar_date ROWS 19 PRECEDING))"""


def featured(clean_rows: str, by: str = "ticker") -> str:
    """Add features to the clean rows and drop rows with any null feature."""
    return f"SELECT * FROM ({indicators_sql(clean_rows, by)}) WHERE list_count([{FEATURE_COLUMNS}]) = 17"


def supervised(clean_rows: str, by: str = "ticker") -> str:
    """Build feature rows with five targets and the last target's date and close price."""
    targets = ", ".join(
        f"lead(daily_return, {k}) OVER series AS y_step_{k + 1}" for k in range(5)
    )
    return f"""
        FROM (
            SELECT *, {targets}, lead(bar_date, 4) OVER series AS later_date,
                lead(close_price, 4) OVER series AS later_close
            FROM ({featured(clean_rows, by)})
            WINDOW series AS (PARTITION BY {by} ORDER BY bar_date))
        WHERE y_step_5 IS NOT NULL"""


def predictions_sql(
    feature_rows: str, model_id: str = "'default'", steps: int = 5
) -> str:
    """Score feature rows with a model bundle by recursively traversing each tree."""
    traversal_ctes = "".join(
        f""",
        walk_{step} AS (
            SELECT row_id, nodes.* FROM given JOIN nodes USING (bundle)
            WHERE step = {step} AND node = 0
            UNION ALL
            SELECT row_id, nodes.*
            FROM walk_{step} AS here LEFT JOIN inputs_{step} USING (row_id, feature)
            JOIN nodes ON (nodes.bundle, nodes.step, nodes.tree) = (here.bundle, {step}, here.tree)
                AND nodes.node = CASE WHEN value IS NULL THEN here.missing_node
                    WHEN value < here.threshold THEN here.yes_node ELSE here.no_node END),
        sum_{step} AS MATERIALIZED (
            SELECT row_id, sum(leaf) AS pred_step_{step} FROM walk_{step}
            WHERE feature IS NULL GROUP BY row_id),
        inputs_{step + 1} AS MATERIALIZED (
            FROM inputs_{step}
            UNION ALL SELECT row_id, 'y_step_{step}', pred_step_{step} FROM sum_{step})"""
        for step in range(1, steps + 1)
    )
    prediction_joins = " ".join(
        f"JOIN sum_{step} USING (row_id)" for step in range(1, steps + 1)
    )
    return f"""
        WITH RECURSIVE given AS MATERIALIZED (
            SELECT *, row_number() OVER () AS row_id, {model_id} AS bundle FROM ({feature_rows})),
        nodes AS MATERIALIZED (
            SELECT model_id AS bundle, unnest(nodes, recursive := true) FROM model_bundles),
        inputs_1 AS MATERIALIZED (
            FROM (SELECT row_id, {FEATURE_COLUMNS}, {CALENDAR_COLUMNS} FROM given)
            UNPIVOT (value FOR feature IN ({FEATURE_COLUMNS}, {CALENDAR_COLUMNS}))){traversal_ctes}
        SELECT * EXCLUDE (row_id, bundle) FROM given {prediction_joins}"""


def price_steps_sql(scored_rows: str) -> str:
    """Explode each scored row into five forecast steps (date, return, close) from its anchor."""
    return f"""
        SELECT *, [{PREDICTION_COLUMNS}][step] AS predicted_return,
            anchor_close * list_product([1 + r FOR r IN [{PREDICTION_COLUMNS}][:step]]) AS predicted_close,
            [anchor_date + d::INT FOR d IN range(1, 10) IF isodow(anchor_date + d::INT) < 6][step]
                AS forecast_date
        FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM ({scored_rows}))"""


def forecast(
    bars: str, by: str = "ticker", model_id: str = "'default'", panel=supervised
) -> str:
    """Forecast each series from the latest row produced by ``panel``."""
    origin_rows = f"""
        SELECT *, bar_date AS origin_date FROM ({panel(clean_bars_sql("FROM source_bars", by), by)})
        JOIN (SELECT {by}, max(bar_date) AS anchor_date,
                arg_max(close_price, bar_date) AS anchor_close
              FROM ({usable("FROM source_bars", by)}) GROUP BY ALL) USING ({by})
        QUALIFY bar_date = max(bar_date) OVER (PARTITION BY {by})"""
    forecast_query = price_steps_sql(predictions_sql(origin_rows, model_id))
    return f"WITH source_bars AS MATERIALIZED ({bars}) {forecast_query}"


CAPS = f"""
    SELECT count(*) AS row_count, quantile_cont(daily_return, 0.01) AS low_cap,
        quantile_cont(daily_return, 0.99) AS high_cap
    FROM ({clean_bars_sql(TRAIN_BARS)})"""

CLIPPED_RETURNS = f"""
    SELECT ticker, bar_date, side, close_price, daily_return AS raw_return,
        least(greatest(daily_return, low_cap), high_cap) AS daily_return
    FROM ({clean_bars_sql(SPLIT_BARS, "ticker, side")}), ({CAPS})"""

MATRICES = supervised(CLIPPED_RETURNS, "ticker, side")
