"""Test the histograms from a single boosting pass against a naive reference implementation."""

from dataclasses import replace
from unittest import mock

import numpy as np

from barloom.models.growth import REGULARIZED, GrowingTree, find_best_splits
from barloom.models.histograms import BINS, Block, TrainingPass, advance_block, measured


def test_features_are_counted_in_pairs_and_match_reference_histograms():
    rng, num_rows = np.random.default_rng(1), 20_000
    bins = rng.integers(BINS, size=(5, num_rows), dtype=np.uint8)
    residuals = rng.integers(-300, 300, num_rows) + 9.0 * bins[0] - 7.0 * bins[3]
    keys = rng.integers(1 << 64, size=num_rows, dtype=np.uint64)
    block = Block(keys=keys, bins=bins, residuals={0: residuals}, places={}, now=0)
    params = replace(REGULARIZED, row_share=0.5, input_share=1)
    tree = GrowingTree(params, 0, 0, len(bins), 1.0)
    sample_mask = keys * tree.routes["salt"] < 1 << 63

    for level in range(4):
        training_pass = TrainingPass(
            level, params.depth, params.row_share, [1.0], {(0, 0): tree.routes}
        )
        updated_block = advance_block(block, training_pass)
        with mock.patch("numpy.bincount", wraps=np.bincount) as mock_bincount:
            histograms = measured(updated_block, training_pass)[0, 0]
        assert mock_bincount.call_count == 3

        node_indices = np.searchsorted(
            tree.routes["open"], updated_block["places"][0, 0]
        )[sample_mask]
        for histogram, weights in zip(
            histograms, (1, residuals[sample_mask]), strict=True
        ):
            expected = np.zeros((BINS, len(bins), 2**level))
            for feature_index, feature_bins in enumerate(bins):
                np.add.at(
                    expected,
                    (feature_bins[sample_mask], feature_index, node_indices),
                    weights,
                )
            assert np.array_equal(histogram, expected)
        tree.split(find_best_splits(params, 1.0, *histograms))


def test_joint_feature_bins_are_reused_across_trees():
    rng = np.random.default_rng(2)
    num_rows = 5000
    accessed_features = []

    class AccessTrackingBins(np.ndarray):
        def __getitem__(self, index):
            accessed_features.append(index)
            return np.asarray(self)[index]

    bins = rng.integers(BINS, size=(4, num_rows), dtype=np.uint8).view(
        AccessTrackingBins
    )
    keys = rng.integers(1 << 64, size=num_rows, dtype=np.uint64)
    residuals = dict(enumerate(rng.normal(0, 100, (3, num_rows))))
    block = Block(keys=keys, bins=bins, residuals=residuals, places={}, now=0)
    params = replace(REGULARIZED, input_share=1)
    trees = {
        (0, step): GrowingTree(params, 0, step, 4, 1.0).routes for step in residuals
    }
    training_pass = TrainingPass(0, params.depth, params.row_share, [1.0] * 3, trees)
    assert (
        measured(advance_block(block, training_pass), training_pass).keys()
        == trees.keys()
    )
    assert sorted(accessed_features) == [0, 1, 2, 3]
