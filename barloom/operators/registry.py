"""The model registry as a table: the versions of each registered model and their aliases."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import utc_literal
from barloom.functions.numbers import finite_or_null
from barloom.operators.experiments import TEST_ERROR, select_best_runs, metric
from barloom.operators.joins import salted_join

CANDIDATE = "Candidate"
CHALLENGER = "Challenger"
CHAMPION = "Champion"
ALIASES = (CANDIDATE, CHALLENGER, CHAMPION)
APPROVED = "approved"


def resolve_aliases(
    versions: DataFrame, aliases: Sequence[str] | None = ALIASES
) -> DataFrame:
    """Return the highest version and its run for each registry and ``alias``.

    Pass ``aliases=None`` to resolve all aliases.
    """
    alias_filter = (
        F.isnotnull("alias") if aliases is None else F.col("alias").isin(*aliases)
    )
    exploded = versions.withColumn("alias", F.explode("aliases")).filter(alias_filter)
    return exploded.groupBy("registry_name", "alias").agg(
        F.max("model_version").alias("model_version"),
        F.max_by("run_id", "model_version").alias("run_id"),
    )


def build_alias_lineage(
    versions: DataFrame, runs: DataFrame, bundle_root: str
) -> DataFrame:
    """Build the JSON ``metadata`` shipped with the model, for each registry and assigned alias.

    A version with no matching run gets the outcome 'no_run' and null metadata.
    """
    aliased = (
        resolve_aliases(versions, aliases=None)
        .groupBy("registry_name", "model_version", "run_id")
        .agg(F.collect_list("alias").alias("aliases"))
        .withColumn("alias_text", alias_text())
    )
    known_runs = runs.drop("registry_name").withColumn("known", F.lit(True))
    joined = aliased.join(known_runs, "run_id", "left").withColumn(
        "model_alias", F.explode("aliases")
    )

    run_info = F.struct(
        F.concat(F.lit(f"{bundle_root}/"), "run_id").alias("_artifact_uri"),
        F.col("run_status").alias("_status"),
        "lifecycle",
        "config_name",
        "started_at",
    )
    finite_metrics = F.transform_values(
        "metrics", lambda _, value: finite_or_null(value)
    )
    metadata = F.struct(
        "registry_name",
        "model_alias",
        F.col("model_version").cast("string").alias("version"),
        F.col("alias_text").alias("aliases"),
        "run_id",
        run_info.alias("run_info"),
        F.struct(F.col("run_date").cast("string").alias("run_date")).alias("tags"),
        F.ifnull(F.col("params"), F.create_map()).alias("params"),
        F.ifnull(finite_metrics, F.create_map()).alias("metrics"),
    )
    return joined.select(
        "registry_name",
        "model_alias",
        "model_version",
        "run_id",
        "alias_text",
        F.when(F.col("known"), "ok").otherwise("no_run").alias("outcome"),
        F.col("run_date").alias("trained_on"),
        finite_or_null(metric(TEST_ERROR)).alias("test_rmse"),
        F.when(F.col("known"), F.to_json(metadata, {"ignoreNullFields": "true"})).alias(
            "metadata"
        ),
    )


def reassign_aliases(versions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign each ``alias`` in ``assignments`` to its ``model_version``, removing it elsewhere."""
    by_registry = assignments.groupBy("registry_name").agg(
        F.collect_list(F.struct("alias", "model_version")).alias("_moves")
    )
    retained = F.array_except(F.ifnull(F.col("aliases"), F.array()), "_moves.alias")
    assigned = F.filter("_moves", lambda x: x.model_version == F.col("model_version"))[
        "alias"
    ]
    updated_aliases = F.coalesce(F.concat(retained, F.sort_array(assigned)), "aliases")
    joined = salted_join(
        versions, by_registry, "registry_name", "left", row_id="model_version"
    )
    return joined.withColumn("aliases", updated_aliases).drop("_moves")


def select_winning_runs(runs: DataFrame, run_date: date | None) -> DataFrame:
    """Return each registry's best run on ``run_date``, or across all dates if it is None."""
    eligible_runs = (
        runs if run_date is None else runs.filter(F.col("run_date") == run_date)
    )
    return select_best_runs(eligible_runs, ["registry_name"]).select(
        "registry_name", "run_id"
    )


def register_runs(
    versions: DataFrame, best_runs: DataFrame, day: date, now: datetime
) -> DataFrame:
    """Return the registry with each best run added as its model's latest version and Candidate.

    New versions record ``day`` in ``won_on``. Runs already registered for ``day`` are skipped.
    """
    if "won_on" in versions.columns:
        registered = versions.filter(F.col("won_on") == day)
        best_runs = best_runs.join(registered, ["registry_name", "run_id"], "left_anti")
    max_versions = versions.groupBy("registry_name").agg(
        F.max("model_version").alias("highest")
    )
    new_versions = best_runs.join(max_versions, "registry_name", "left").select(
        "registry_name",
        (F.zeroifnull("highest") + 1).alias("model_version"),
        "run_id",
        utc_literal(now).alias("created_at"),
        F.array(F.lit(CANDIDATE)).alias("aliases"),
        F.lit(APPROVED).alias("validation_status"),
        F.lit(day).alias("won_on"),
    )
    assignments = new_versions.withColumn("alias", F.lit(CANDIDATE))
    return reassign_aliases(versions, assignments).unionByName(
        new_versions, allowMissingColumns=True
    )


def alias_text() -> Column:
    """Return a version's distinct aliases in ascending order, joined by '-'."""
    return F.concat_ws("-", F.sort_array(F.array_distinct("aliases")))
