"""The monitoring queries in DuckDB SQL."""

from barloom.plans.inputs_sql import (
    ALL_BARS,
    FEATURE_COLUMNS,
    TRAIN_BARS,
    clean_bars_sql,
    predictions_sql,
    supervised,
)

_NUMERIC_COLUMNS = f"{FEATURE_COLUMNS}, target, prediction"


def monitored_rows_sql(bars_sql: str) -> str:
    """Build SQL that derives features, the target and the default model's prediction from raw bars."""
    return f"""
        SELECT ticker, bar_date, {FEATURE_COLUMNS}, y_step_1 AS target, pred_step_1 AS prediction
        FROM ({predictions_sql(supervised(clean_bars_sql(bars_sql)), steps=1)})"""


def _latest_days_sql(source_sql: str) -> str:
    return (
        f"FROM ({source_sql}) QUALIFY dense_rank() OVER (ORDER BY bar_date DESC) <= 20"
    )


def _distribution_distances_sql(values_sql: str, group_by: str) -> str:
    """Build SQL for the sizes, normalized Wasserstein distance and KS statistic of two samples."""
    return f"""
        SELECT {group_by}, count(*) FILTER (in_baseline) AS n, count(*) FILTER (NOT in_baseline) AS m,
            coalesce(sum(gap * width), 0) / greatest(stddev_pop(value) FILTER (in_baseline), 0.001)
                AS area,
            max(gap) AS widest_gap
        FROM (
            SELECT *, lead(value) OVER up_to - value AS width,
                abs(sum(in_baseline::INT) OVER up_to / sum(in_baseline::INT) OVER whole
                    - sum(1 - in_baseline::INT) OVER up_to / sum(1 - in_baseline::INT) OVER whole)
                    AS gap
            FROM ({values_sql})
            WINDOW whole AS (PARTITION BY {group_by}), up_to AS (PARTITION BY {group_by} ORDER BY value))
        GROUP BY {group_by}"""


ESTABLISH_BASELINE = monitored_rows_sql(TRAIN_BARS)


def _drift_score_ctes_sql(current_sql: str) -> str:
    values_sql = f"FROM paired UNPIVOT (value FOR column_name IN ({_NUMERIC_COLUMNS}))"
    return f"""
        WITH baseline AS MATERIALIZED ({ESTABLISH_BASELINE}),
        present AS MATERIALIZED ({current_sql}),
        paired AS (
            SELECT *, false AS in_baseline FROM present
            UNION ALL
            SELECT baseline.* REPLACE (day AS bar_date), true
            FROM baseline, (SELECT DISTINCT bar_date AS day FROM present)),
        shares AS (
            SELECT bar_date, a / sum(a) OVER day AS p, b / sum(b) OVER day AS q
            FROM (
                SELECT bar_date, count(*) FILTER (in_baseline) AS a, count(*) - a AS b
                FROM paired GROUP BY bar_date, ticker)
            WINDOW day AS (PARTITION BY bar_date)),
        scores AS (
            SELECT bar_date, column_name, 'wasserstein' AS test_name, area AS score
            FROM ({_distribution_distances_sql(values_sql, "bar_date, column_name")})
            UNION ALL
            SELECT bar_date, 'ticker', 'jensen_shannon', sqrt(greatest(0, sum(
                if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2))
            FROM shares GROUP BY bar_date)"""


def daily_metrics_sql(current_sql: str) -> str:
    """Build SQL for daily monitoring metrics. ``current_sql`` may reference the ``baseline`` CTE."""
    return f"""
        {_drift_score_ctes_sql(current_sql)}
        SELECT bar_date, num_tickers, prediction_drift, num_drifted_columns, share_missing_values
        FROM (
            SELECT bar_date, count(*)::INT AS num_tickers,
                1 - count(prediction) / count(*) AS share_missing_values
            FROM present GROUP BY bar_date)
        JOIN (
            SELECT bar_date, max(score) FILTER (column_name = 'prediction') AS prediction_drift,
                count(*) FILTER (score >= 0.1)::INT AS num_drifted_columns
            FROM scores GROUP BY bar_date) USING (bar_date)"""


MONITORING_BACKFILL = daily_metrics_sql(_latest_days_sql(monitored_rows_sql(ALL_BARS)))

DASHBOARD_PANELS = f"""
    SELECT panel, bar_date, metric_value, min_tickers, max_tickers
    FROM (
        SELECT * REPLACE (num_drifted_columns::DOUBLE AS num_drifted_columns),
            min(num_tickers) OVER () AS min_tickers, max(num_tickers) OVER () AS max_tickers
        FROM ({MONITORING_BACKFILL}) ORDER BY bar_date DESC LIMIT 50)
    UNPIVOT (
        metric_value FOR panel IN (prediction_drift, num_drifted_columns, share_missing_values))"""

DRIFT_COLUMN_SCORES = f"""
    {_drift_score_ctes_sql(_latest_days_sql(monitored_rows_sql(ALL_BARS)))} SELECT *, score >= 0.1 AS drifted FROM scores"""

_TICKER_RETURNS = f"""
    SELECT ticker, y_step_1 AS value, true AS in_baseline FROM ({supervised(clean_bars_sql(TRAIN_BARS))})
    UNION ALL
    SELECT ticker, y_step_1, false FROM ({_latest_days_sql(supervised(clean_bars_sql(ALL_BARS)))})"""

DRIFT_BY_TICKER = f"""
    SELECT ticker, n AS baseline_rows, m AS current_rows,
        if(n > 1000, 'wasserstein', 'ks') AS test_name, if(n > 1000, area, widest_gap) AS score,
        CASE WHEN n > 1000 THEN NULL WHEN scaled < 0.2 THEN 1 ELSE 2 * list_sum(
            [(-1) ** (k - 1) * exp(-2 * (k * scaled) ** 2) FOR k IN range(1, 200)]) END AS p_value,
        if(n > 1000, score >= 0.1, p_value < 0.05) AS drifted
    FROM (
        SELECT *, widest_gap * sqrt(n * m / (n + m)) AS scaled
        FROM ({_distribution_distances_sql(_TICKER_RETURNS, "ticker")}) WHERE n > 0 AND m > 0)"""

DAILY_MODEL_ERROR = f"""
    SELECT bar_date, count(*)::INT AS num_tickers, sqrt(avg((prediction - target) ** 2)) AS rmse,
        avg(prediction - target) AS bias,
        avg(((prediction > 0) = (target > 0))::INT) AS direction_share
    FROM ({monitored_rows_sql(ALL_BARS)}) GROUP BY bar_date"""
