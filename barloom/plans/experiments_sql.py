"""The queries on experiment runs in DuckDB SQL."""

from barloom.plans.inputs_sql import finite_or_null_sql

RUN_ORDER_BY = "ORDER BY test_rmse, started_at DESC, run_id"
QUALIFYING_RUNS = """
    SELECT *, metrics['overall_test_rmse'] AS test_rmse, metrics['overall_train_rmse'] AS train_rmse
    FROM experiment_runs WHERE lifecycle = 'active' AND isfinite(test_rmse)"""

RUN_METRIC_ROWS = f"""
    SELECT run_id, regexp_replace(key, '_(train|test)_rmse$', '') AS scope, registry_name,
        max({finite_or_null_sql("value")}) FILTER (ends_with(key, '_train_rmse')) AS train_rmse,
        max({finite_or_null_sql("value")}) FILTER (ends_with(key, '_test_rmse')) AS test_rmse,
        test_rmse - train_rmse AS overfit_gap
    FROM (SELECT *, unnest(map_entries(metrics), recursive := true) FROM experiment_runs)
    WHERE regexp_matches(key, '_(train|test)_rmse$') GROUP BY 1, 2, 3"""

BEST_RUN_PER_DAY = f"""
    SELECT registry_name, run_date,
        row_number() OVER (PARTITION BY registry_name, run_date {RUN_ORDER_BY})::INT AS place,
        run_id, test_rmse,
        first_value(run_id) OVER (PARTITION BY registry_name {RUN_ORDER_BY}) AS best_ever_run_id
    FROM ({QUALIFYING_RUNS}) QUALIFY place <= 2 AND run_date IS NOT NULL"""

FACTOR_EFFECTS = f"""
    WITH settings AS (
        SELECT config_name, unnest(map_keys(params)) AS factor,
            unnest(map_values(params)) AS factor_level, train_rmse, test_rmse
        FROM ({QUALIFYING_RUNS}) WHERE isfinite(train_rmse))
    SELECT *, mean_test_rmse - (
        SELECT avg(test_rmse) FROM settings AS other
        WHERE other.config_name = own.config_name AND other.factor = own.factor
            AND other.factor_level <> own.factor_level) AS test_effect
    FROM (
        SELECT config_name, factor, factor_level, count(*) AS run_count,
            avg(train_rmse) AS mean_train_rmse, avg(test_rmse) AS mean_test_rmse,
            min(test_rmse) AS best_test_rmse
        FROM settings WHERE factor_level IS NOT NULL GROUP BY ALL) AS own"""
