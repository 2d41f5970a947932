"""Histogram selection against sorting all scores."""

import math
from unittest import mock

import numpy as np
import pytest

from barloom.llm.search import quantize_vectors, top_k
from barloom.session import create_literal_dataframe
from tests.builders import collect_sorted


def make_vectors_df(spark, rows):
    return create_literal_dataframe(spark, rows, "id long, vector array<long>")


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v, strict=False)), n)
            for n, v in candidates
        ]
        best = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(best, start=1)
        )


@pytest.mark.parametrize("largest", [2, 2**27])
def test_many_tiles_agree_with_sorting_through_ties_and_huge_scores(spark, largest):
    made = np.random.default_rng(1).integers(-largest, largest + 1, (150, 4)).tolist()
    rows = list(enumerate(made + [made[0]] * 60 + [[0] * 4, [], [1, 1]]))
    rows += rows[:3]
    queries = rows[:213:10] + rows[211:213]
    with mock.patch.multiple(
        "barloom.llm.search", _QUERY_BLOCK_VALUES=50, _SCORES_AT_ONCE=4000
    ):
        found = top_k(
            make_vectors_df(spark, queries * 2), make_vectors_df(spark, rows), 7
        )
    assert collect_sorted(found) == sorted(brute_force_top_k(queries, rows, 7))


def test_unusable_vectors_take_no_part_and_few_candidates_are_all_returned(spark):
    given = [
        [1.0, -0.3],
        [-0.001, 0.5],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (n, vector, "mine") for n, vector in [*enumerate(given), (None, [1.0, 1.0])]
    ]
    table = create_literal_dataframe(
        spark, rows, "vec_id long, embedding array<float>, vector string"
    )
    usable = quantize_vectors(table, "vec_id", "embedding", 256).selectExpr(
        "*", "0 AS floor", "0 AS row"
    )
    score = 256 * -1 + -77 * 128
    assert collect_sorted(top_k(usable, usable, 5)) == [
        (0, 1, 1, score),
        (1, 1, 0, score),
    ]


def test_empty_sides_and_scores_beyond_the_exact_range(spark):
    none = make_vectors_df(spark, [])
    one = make_vectors_df(spark, [(1, [3])])
    assert all(
        top_k(*sides, 5).isEmpty() for sides in ((none, one), (one, none), (one, one))
    )
    with pytest.raises(ValueError, match="too long"):
        top_k(*[make_vectors_df(spark, [(1, [2**40])])] * 2, 5)
