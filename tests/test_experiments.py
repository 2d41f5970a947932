"""Test experiment grid expansion and detection of pending grid runs."""

import itertools
import math

import yaml

from barloom.operators.experiments import expand_grids, parse_configs
from barloom.plans.experiments import experiment_grid, pending_grid_runs
from barloom.session import create_literal_dataframe
from barloom.sources.schemas import EXPERIMENT_CONFIGS
from barloom.sources.tables import read_table
from tests.builders import collect_sorted


def parsed(spark, **yaml_by_name):
    return parse_configs(
        create_literal_dataframe(spark, yaml_by_name.items(), EXPERIMENT_CONFIGS)
    )


def build_reference_grids(spark, data_dir) -> dict[str, list[dict]]:
    grids = {}
    for name, config_yaml in read_table(
        spark, data_dir, "experiment_configs"
    ).collect():
        try:
            factors = yaml.safe_load(config_yaml)["factor_levels"]
        except (yaml.YAMLError, KeyError, TypeError):
            continue
        combinations = itertools.product(*factors.values())
        grids[name] = [
            dict(zip(factors, map(str, levels), strict=True)) for levels in combinations
        ]
    return grids


def run_name(levels: dict) -> str:
    return "_".join(f"{factor}={level}" for factor, level in levels.items())


def test_factors_and_levels_preserve_order_and_formatting(spark):
    config_yaml = (
        "factor_levels:\n  z: [0.10, true]\n  a:\n    - süd\n    - no\n    - süd\n"
    )
    grid = collect_sorted(
        expand_grids(parsed(spark, grid=config_yaml)),
        "combo_no",
        "experiment_name",
        "run_name",
    )
    names = [f"z={z}_a={a}" for z in ("0.10", "True") for a in ("süd", "no", "süd")]
    assert grid == [
        (combo_no, "z_a", name) for combo_no, name in enumerate(names, start=1)
    ]


def test_invalid_configs_report_a_reason(spark):
    configs_df = parsed(
        spark,
        a="",
        b="factor_levels: [1",
        c="factor_levels: {x: [1], y: []}",
        d="factor_levels: {x: [[1]]}",
    )
    problems = [
        problem for _, problem in collect_sorted(configs_df, "config_name", "problem")
    ]
    assert problems == ["no_factors", "invalid_yaml", *["factor_without_levels"] * 2]
    assert expand_grids(configs_df).isEmpty()


def test_grid_larger_than_one_chunk_is_fully_expanded(spark):
    config_yaml = yaml.dump(
        {"factor_levels": {name: list(range(50)) for name in "abc"}}
    )
    grid_df = expand_grids(parsed(spark, wide=config_yaml))
    assert grid_df.select("run_name").distinct().count() == grid_df.count() == 50**3


def test_sample_grids_match_cartesian_product(spark, data_dir):
    expected = [
        (name, combo_no, "_".join(levels), run_name(levels))
        for name, grid in build_reference_grids(spark, data_dir).items()
        for combo_no, levels in enumerate(grid, start=1)
    ]
    assert collect_sorted(experiment_grid(spark, data_dir)) == sorted(expected)


def test_pending_combinations_match_brute_force(spark, data_dir):
    finished_by_training = {}
    for run in read_table(spark, data_dir, "experiment_runs").collect():
        key = (run.registry_name, run.config_name, run.started_at.date())
        finished_params = finished_by_training.setdefault(key, [])
        rmse = (run.metrics or {}).get("overall_test_rmse")
        has_valid_rmse = rmse is not None and math.isfinite(rmse)
        if has_valid_rmse and (run.run_status, run.lifecycle) == ("FINISHED", "active"):
            finished_params.append(run.params or {})

    grids = build_reference_grids(spark, data_dir)
    expected = []
    for key, finished_params in finished_by_training.items():
        grid = grids.get(key[1], [])
        pending = [
            (combo_no, run_name(levels))
            for combo_no, levels in enumerate(grid, start=1)
            if not any(levels.items() <= params.items() for params in finished_params)
        ]
        expected += [
            (*key, *combination, len(grid) - len(pending)) for combination in pending
        ]
    assert expected and collect_sorted(pending_grid_runs(spark, data_dir)) == sorted(
        expected
    )
