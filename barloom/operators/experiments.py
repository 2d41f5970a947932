"""Expand experiment grids and analyze their results in the runs table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.documents import with_column_evaluated_once
from barloom.functions.numbers import finite_or_null
from barloom.operators.joins import prepare_lookup_table

try:
    import yaml
except ImportError:
    yaml = None

TEST_ERROR = "overall_test_rmse"
TRAIN_ERROR = "overall_train_rmse"

_PARSED_CONFIG_SCHEMA = (
    "problem string, factors array<struct<name: string, levels: array<string>>>"
)
_BOOLEAN_LEVELS = {"true": "True", "false": "False"}
_COMBOS_PER_TASK = 100_000


def metric(key: str) -> Column:
    """Return a run's value for a metric, or null if it is missing."""
    return F.try_element_at("metrics", F.lit(key))


def parse_configs(configs: DataFrame) -> DataFrame:
    """Parse each config into ``factors`` in declaration order, or a ``problem`` if invalid."""
    if yaml is None:
        raise ImportError("reading experiment configs needs the PyYAML package")
    parse_udf = F.udf(_parse_factors, _PARSED_CONFIG_SCHEMA, useArrow=True)
    return with_column_evaluated_once(configs, "parsed", parse_udf("body")).select(
        "config_name", "parsed.*"
    )


def expand_grids(parsed_configs: DataFrame) -> DataFrame:
    """Return one row per config and combination, with names, factor ``levels`` and ``grid_size``.

    Each combination index is decoded as a mixed-radix number with one digit per factor, so the
    grid is generated in independent chunks rather than by cross joining the factors.
    """

    def count_combinations(factors: Column) -> Column:
        return F.aggregate(
            factors,
            F.lit(1).cast("bigint"),
            lambda acc, factor: acc * F.size(factor.levels),
        )

    def select_level(factor: Column, position: Column) -> Column:
        stride = count_combinations(F.slice("factors", position + 2, F.size("factors")))
        level_index = F.call_function("div", F.col("index"), stride) % F.size(
            factor.levels
        )
        return F.struct(
            factor["name"], F.get(factor.levels, level_index.cast("int")).alias("level")
        )

    last_index = count_combinations(F.col("factors")) - 1
    chunk_starts = F.sequence(
        F.lit(0).cast("bigint"), last_index, F.lit(_COMBOS_PER_TASK)
    )
    chunk_indices = F.sequence(
        "start", F.least(F.col("start") + (_COMBOS_PER_TASK - 1), last_index)
    )
    pairs = F.transform(
        "chosen", lambda entry: F.concat_ws("=", entry["name"], entry.level)
    )
    return (
        parsed_configs.filter(F.col("problem").isNull())
        .withColumn("start", F.explode(chunk_starts))
        .repartition("config_name", "start")
        .withColumn("index", F.explode(chunk_indices))
        .withColumn("chosen", F.transform("factors", select_level))
        .select(
            "config_name",
            (F.col("index") + 1).alias("combo_no"),
            F.array_join("chosen.name", "_").alias("experiment_name"),
            F.array_join(pairs, "_").alias("run_name"),
            F.map_from_entries("chosen").alias("levels"),
            (last_index + 1).alias("grid_size"),
        )
    )


def get_pending_combinations(runs: DataFrame, parsed_configs: DataFrame) -> DataFrame:
    """Return each training's grid combinations that have no active, finished and scored run."""
    training_keys = ["registry_name", "config_name", "training_day"]
    is_completed = (
        (F.col("run_status") == "FINISHED")
        & (F.col("lifecycle") == "active")
        & finite_or_null(metric(TEST_ERROR)).isNotNull()
    )
    param_values = F.transform(
        "factors.name", lambda factor: F.try_element_at("params", factor)
    )
    dated_runs = runs.withColumn("training_day", F.to_date("started_at"))
    configs = prepare_lookup_table(parsed_configs)
    completed_runs = (
        dated_runs.filter(is_completed)
        .join(configs, "config_name")
        .withColumn("setting", param_values)
    )

    grids = prepare_lookup_table(
        expand_grids(parsed_configs).withColumn("setting", F.map_values("levels"))
    )
    pending = (
        dated_runs.select(training_keys)
        .distinct()
        .join(grids, "config_name")
        .join(
            completed_runs.select(*training_keys, "setting").distinct(),
            [*training_keys, "setting"],
            "left_anti",
        )
    )
    # Each window partition is bounded by the grid size, regardless of the number of runs.
    completed_count = F.col("grid_size") - F.count("*").over(
        Window.partitionBy(training_keys)
    )
    return pending.select(
        *training_keys, "combo_no", "run_name", completed_count.alias("done_combos")
    )


def get_errors_by_scope(runs: DataFrame) -> DataFrame:
    """Unpack the flat metrics map into train RMSE, test RMSE and their gap per run and scope."""
    suffix_pattern = r"_(?:train|test)_rmse\z"
    keys = F.filter(F.map_keys("metrics"), lambda key: key.rlike(suffix_pattern))
    scopes = F.array_distinct(
        F.transform(keys, lambda key: F.regexp_replace(key, suffix_pattern, ""))
    )

    def get_scoped_metric(name: str) -> Column:
        key = F.concat("scope", F.lit(f"_{name}"))
        return finite_or_null(F.try_element_at("metrics", key)).alias(name)

    return (
        runs.withColumn("scope", F.explode(scopes))
        .select(
            "run_id",
            "scope",
            "registry_name",
            get_scoped_metric("train_rmse"),
            get_scoped_metric("test_rmse"),
        )
        .withColumn("overfit_gap", F.col("test_rmse") - F.col("train_rmse"))
    )


def select_best_runs(
    runs: DataFrame, keys: Sequence[str], places: int = 1
) -> DataFrame:
    """Return the top ``places`` active runs per group by lowest ``test_rmse``.

    Ties are broken by the latest start, then the lowest run ID. Spark applies the per-group limit
    before the shuffle, so large groups are cheap.
    """
    scored_runs = runs.withColumn("test_rmse", finite_or_null(metric(TEST_ERROR)))
    eligible_runs = scored_runs.filter(
        (F.col("lifecycle") == "active") & F.col("test_rmse").isNotNull()
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        "test_rmse", F.desc("started_at"), "run_id"
    )
    ranked_runs = eligible_runs.withColumn("place", F.row_number().over(rank_window))
    return ranked_runs.filter(F.col("place") <= places)


def rank_daily_runs(runs: DataFrame) -> DataFrame:
    """Return the top two runs per registered model and day, with the model's all-time best run."""
    daily_best = select_best_runs(
        runs.dropna(subset="run_date"), ["registry_name", "run_date"], places=2
    )
    all_time_best = select_best_runs(runs, ["registry_name"]).select(
        "registry_name", F.col("run_id").alias("best_ever_run_id")
    )
    return daily_best.select(
        "registry_name", "run_date", "place", "run_id", "test_rmse"
    ).join(all_time_best, "registry_name")


def compute_factor_effects(runs: DataFrame) -> DataFrame:
    """Compute each factor level's mean errors and its test RMSE difference from other levels."""
    scored_runs = runs.filter(F.col("lifecycle") == "active").withColumns(
        {
            "train": finite_or_null(metric(TRAIN_ERROR)),
            "test": finite_or_null(metric(TEST_ERROR)),
        }
    )
    level_stats = (
        scored_runs.select(
            "config_name",
            "train",
            "test",
            F.explode("params").alias("factor", "factor_level"),
        )
        .dropna()
        .groupBy("config_name", "factor", "factor_level")
        .agg(
            F.count("*").alias("run_count"),
            F.avg("train").alias("mean_train_rmse"),
            F.avg("test").alias("mean_test_rmse"),
            F.min("test").alias("best_test_rmse"),
        )
    )
    # A logged seed or ID has one level per run, so join the totals instead of using a window.
    error_sum = F.col("run_count") * F.col("mean_test_rmse")
    factor_totals = level_stats.groupBy("config_name", "factor").agg(
        F.sum("run_count").alias("all_runs"), F.sum(error_sum).alias("all_errors")
    )
    other_levels_mean = F.try_divide(
        F.col("all_errors") - error_sum, F.col("all_runs") - F.col("run_count")
    )
    return level_stats.join(factor_totals, ["config_name", "factor"]).select(
        *level_stats.columns,
        (F.col("mean_test_rmse") - other_levels_mean).alias("test_effect"),
    )


def _parse_factors(body: str) -> dict:
    """Parse one YAML config. BaseLoader builds no custom objects and keeps scalars as strings."""
    try:
        document = yaml.load(body, Loader=yaml.BaseLoader)
    except (yaml.YAMLError, RecursionError):
        return {"problem": "invalid_yaml", "factors": None}
    grid = document.get("factor_levels") if isinstance(document, dict) else None
    if not grid or not isinstance(grid, dict):
        return {"problem": "no_factors", "factors": None}
    factors = []
    for name, levels in grid.items():
        if not isinstance(levels, list) or {type(level) for level in levels} != {str}:
            return {"problem": "factor_without_levels", "factors": None}
        normalized_levels = [_BOOLEAN_LEVELS.get(level, level) for level in levels]
        factors.append({"name": name, "levels": normalized_levels})
    return {"problem": None, "factors": factors}
