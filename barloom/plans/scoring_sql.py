"""The scoring queries in DuckDB SQL."""

from barloom.plans.inputs_sql import (
    ALL_BARS,
    MATRICES,
    PREDICTION_COLUMNS,
    SERVING_BARS,
    TARGET_COLUMNS,
    clean_bars_sql,
    featured,
    forecast,
    predictions_sql,
    price_steps_sql,
    supervised,
    usable,
)

_STEP_RMSES = [
    f"sqrt(avg((y_step_{step} - pred_step_{step}) ** 2))" for step in range(1, 6)
]
_CHAIN_RMSE = f"({' + '.join(_STEP_RMSES)}) / 5"
_SCORED_HISTORY = predictions_sql(supervised(clean_bars_sql(ALL_BARS)))

PREDICT_STORED_CHAIN = (
    f"SELECT ticker, bar_date, {PREDICTION_COLUMNS} FROM ({_SCORED_HISTORY})"
)

RMSE_REPORT = f"""
    SELECT side, scope, count(*) AS row_count,
        {", ".join(f"{rmse_sql} AS rmse_step_{step}" for step, rmse_sql in enumerate(_STEP_RMSES, 1))},
        {_CHAIN_RMSE} AS rmse
    FROM (SELECT *, unnest(['overall', 'ticker:' || ticker]) AS scope FROM ({predictions_sql(MATRICES)}))
    GROUP BY side, scope"""

NAIVE_RMSE_BASELINES = f"""
    WITH targets AS (
        SELECT side, return_lag1, unnest([1, 2, 3, 4, 5]) AS step, unnest([{TARGET_COLUMNS}]) AS target
        FROM ({MATRICES})),
    guessed AS (
        FROM (
            SELECT *, 0::DOUBLE AS zero, return_lag1 AS persistence,
                coalesce(avg(target) FILTER (side = 'train') OVER (PARTITION BY step), 0)
                    AS train_mean
            FROM targets)
        UNPIVOT (guess FOR baseline IN (zero, persistence, train_mean)))
    SELECT *, avg(step_rmse) OVER (PARTITION BY side, baseline) AS rmse
    FROM (
        SELECT side, baseline, step, count(*) AS row_count,
            sqrt(avg((target - guess) ** 2)) AS step_rmse
        FROM guessed GROUP BY ALL)"""

_TEST_ROWS_PER_MODEL = f"""
    SELECT * FROM ({MATRICES}), (SELECT model_id FROM model_bundles) WHERE side = 'test'"""

COMPARE_STORED_MODELS = f"""
    SELECT *, row_number() OVER (ORDER BY test_rmse, model_id)::INT AS place,
        coalesce(test_rmse < max(test_rmse) FILTER (model_id = 'default') OVER (), false)
            AS beats_default
    FROM (
        SELECT model_id, count(ticker) AS test_rows, {_CHAIN_RMSE} AS test_rmse
        FROM (SELECT model_id FROM model_bundles)
        LEFT JOIN ({predictions_sql(_TEST_ROWS_PER_MODEL, "model_id")}) USING (model_id)
        GROUP BY model_id)"""

_ANCHORED_HISTORY = f"""
    SELECT *, later_date AS anchor_date, later_close AS anchor_close FROM ({_SCORED_HISTORY})"""

BACKTEST_PRICE_PATHS = f"""
    SELECT ticker, step, count(*) AS forecasts, count(actual) AS matched,
        avg(abs(predicted_close - actual) / actual) AS mape,
        avg(abs(anchor_close - actual) / actual) AS naive_mape
    FROM ({price_steps_sql(_ANCHORED_HISTORY)})
    LEFT JOIN (
        SELECT ticker, bar_date AS forecast_date, close_price AS actual
        FROM ({usable(ALL_BARS)}) WHERE close_price > 0
    ) USING (ticker, forecast_date)
    GROUP BY ticker, step"""

FORECAST_ALL_TICKERS = f"""
    SELECT ticker, step, origin_date, forecast_date, predicted_return, predicted_close
    FROM ({forecast(SERVING_BARS)})"""

FORECAST_LATEST_ORIGIN = f"""
    SELECT ticker, step, origin_date, forecast_date AS business_date,
        anchor_date + step AS calendar_date, predicted_return, predicted_close
    FROM ({forecast(SERVING_BARS, panel=featured)})"""

_WEEKLY_FORECAST_CTES = "".join(
    f""",
    week_{week} AS MATERIALIZED (
        SELECT ticker, {5 * (week - 1)} + step AS day_no, {week} AS round_no, forecast_date,
            predicted_return, predicted_close
        FROM ({forecast(f"FROM bars_{week}")})),
    bars_{week + 1} AS MATERIALIZED (
        FROM bars_{week}
        UNION ALL SELECT 0, ticker, forecast_date, predicted_close FROM week_{week})"""
    for week in range(1, 5)
)

FORECAST_ROLLED_FORWARD = f"""
    WITH bars_1 AS (SELECT bar_id, ticker, bar_date, close_price FROM ({SERVING_BARS}))
    {_WEEKLY_FORECAST_CTES}
    FROM week_1 UNION ALL FROM week_2 UNION ALL FROM week_3 UNION ALL FROM week_4"""

_BOTH_HISTORIES = f"""
    SELECT *, 0 AS bar_id, 'first' AS history FROM ({usable(ALL_BARS)})
    UNION ALL
    SELECT ticker, bar_date, arg_max(close_price, bar_id), 0, 'current'
    FROM price_bars WHERE isfinite(close_price) GROUP BY ticker, bar_date"""
_RECENT_HISTORIES = (
    "FROM histories WHERE bar_date BETWEEN '2025-03-24' AND '2025-06-29'"
)

RESTATEMENT_IMPACT = f"""
    WITH histories AS MATERIALIZED ({_BOTH_HISTORIES}),
    changes AS (
        SELECT ticker, count(*) FILTER (versions = 2) AS restated_bars,
            count(*) FILTER (versions = 1) AS filled_bars,
            min(bar_date) AS first_date, max(bar_date) AS last_date
        FROM (
            SELECT ticker, bar_date, count(*) AS versions FROM histories
            GROUP BY ALL HAVING count(DISTINCT close_price) = versions)
        GROUP BY ticker),
    gaps AS (
        SELECT ticker, max(gap) AS max_return_gap
        FROM (
            SELECT ticker, bar_date, max(daily_return) - min(daily_return) AS gap
            FROM ({clean_bars_sql("FROM histories", "ticker, history")}) GROUP BY ALL HAVING count(*) = 2)
        GROUP BY ticker),
    forecasts AS (
        SELECT ticker, max(predicted_close) FILTER (history = 'first') AS first_forecast,
            max(predicted_close) FILTER (history = 'current') AS current_forecast
        FROM ({forecast(_RECENT_HISTORIES, "ticker, history")}) WHERE step = 5 GROUP BY ticker)
    FROM changes LEFT JOIN gaps USING (ticker) LEFT JOIN forecasts USING (ticker)"""
