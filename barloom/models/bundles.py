"""Model bundles: a regressor chain's feature names, trees, recipe and JSON lineage metadata.

A bundle is stored as one row, or with its nodes split across several rows that share a ``model_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.documents import parse_json_object, with_column_evaluated_once
from barloom.models.recipe import Recipe

NOT_AVAILABLE = "NA"

_METADATA_SCHEMA = """
    run_id string, run_info struct<_artifact_uri: string>, tags struct<run_date: string>,
    version string, params map<string, string>, registry_name string, model_alias string"""

# Maps each field of a response's meta to its path in the bundle metadata.
_LINEAGE_PATHS = {
    "model_registry_name": "registry_name",
    "model_alias": "model_alias",
    "model_version": "version",
    "model_run_id": "run_id",
    "model_uri": "run_info._artifact_uri",
    "model_trained_at": "tags.run_date",
}
LINEAGE_COLUMNS = (*_LINEAGE_PATHS, "params")


def build_bundle(
    nodes_df: DataFrame,
    model_id: str,
    inputs: Sequence[str],
    metadata: str | None = None,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Group a chain's nodes into a bundle with one row per tree."""
    trees_df = nodes_df.groupBy("step", "tree").agg(
        F.collect_list(F.struct("*")).alias("nodes")
    )
    return trees_df.select(
        F.lit(model_id).alias("model_id"),
        F.lit(list(inputs)).alias("feature_names"),
        F.lit(metadata).cast("string").alias("metadata"),
        "nodes",
        F.lit(recipe.to_json()).alias("recipe"),
    )


def list_bundles(bundles_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per bundle, with ``model_id`` and the given bundle-level columns."""
    return bundles_df.select("model_id", *columns).distinct()


def get_recipes(bundles_df: DataFrame, model_ids: Sequence[str]) -> dict[str, Recipe]:
    """Return the recipe for each model ID, falling back to the default if none is stored."""
    json_by_id = {}
    if "recipe" in bundles_df.columns:
        selected_df = bundles_df.filter(F.col("model_id").isin(list(model_ids)))
        json_by_id = dict(list_bundles(selected_df, "recipe").collect())
    return {
        model_id: Recipe.from_json(json_by_id.get(model_id)) for model_id in model_ids
    }


def get_recipe(bundles_df: DataFrame, model_id: str) -> Recipe:
    """Return the recipe for a single bundle."""
    return get_recipes(bundles_df, [model_id])[model_id]


def predicts_returns(bundles_df: DataFrame) -> Column:
    """Build a predicate for bundles that predict returns, from which prices can be derived."""
    if "recipe" not in bundles_df.columns:
        return F.lit(True)
    return F.ifnull(
        F.get_json_object("recipe", "$.target") == Recipe.target, F.lit(True)
    )


def model_lineage(bundles_df: DataFrame) -> DataFrame:
    """Extract each bundle's lineage fields as strings for responses, using 'NA' for missing values."""
    metadata = parse_json_object(F.col("metadata"), _METADATA_SCHEMA)
    parsed_df = with_column_evaluated_once(
        list_bundles(bundles_df, "metadata"), "note", metadata
    )
    param_pairs = F.transform(
        F.sort_array(F.map_entries("note.params")),
        lambda entry: F.concat(
            entry.key, F.lit("="), F.ifnull(entry.value, F.lit(NOT_AVAILABLE))
        ),
    )
    fields = {name: F.col(f"note.{path}") for name, path in _LINEAGE_PATHS.items()}
    fields["params"] = F.array_join(param_pairs, ",")
    return parsed_df.select(
        "model_id",
        *[
            F.ifnull(value, F.lit(NOT_AVAILABLE)).alias(name)
            for name, value in fields.items()
        ],
    )
