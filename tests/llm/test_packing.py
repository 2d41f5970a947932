"""Test bin packing against reference packers, and packed sequences against direct tokenization."""

import os
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm.bins import best_fit_decreasing, plan_bins, reduce_by_dominance
from barloom.llm.packing import assemble_sequences, pack_pieces
from barloom.llm.tokens import TOKEN, tokenize_and_split
from barloom.session import create_literal_dataframe
from tests.llm.builders import (
    make_corpus,
    doc,
    edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

CAPACITY = 30
property_test_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def expand_bin_patterns(patterns):
    return [
        list(Counter(dict(size_counts)).elements())
        for size_counts, num_bins in patterns
        for _ in range(num_bins)
    ]


@cache
def optimal_bin_count(items: tuple, rooms: tuple = ()) -> int:
    if not items:
        return len(rooms)
    *remaining, item = items
    placements = [
        rooms[:n] + (free_space - item,) + rooms[n + 1 :]
        for n, free_space in enumerate(rooms)
    ]
    placements = [placement for placement in placements if min(placement) >= 0] + [
        (*rooms, CAPACITY - item)
    ]
    return min(
        optimal_bin_count(tuple(remaining), tuple(sorted(placement)))
        for placement in placements
    )


@property_test_settings
@given(st.lists(st.integers(3, 19) | st.integers(1, CAPACITY), max_size=10).map(sorted))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed, remaining = reduce_by_dominance(Counter(items), CAPACITY)
    remaining_bin_count = optimal_bin_count(tuple(sorted(remaining.elements())))
    assert len(expand_bin_patterns(fixed)) + remaining_bin_count == optimal_bin_count(
        tuple(items)
    )
    bins = expand_bin_patterns(plan_bins(Counter(items), CAPACITY))
    assert sorted(sum(bins, [])) == items and all(
        sum(bin_items) <= CAPACITY for bin_items in bins
    )


def test_dominance_reduction_packs_pairs_and_triples():
    fixed, remaining = reduce_by_dominance({30: 2, 21: 5, 9: 5}, CAPACITY)
    assert expand_bin_patterns(fixed) == [[30]] * 2 + [[21, 9]] * 5 and not remaining
    fixed, _ = reduce_by_dominance({14: 1, 9: 1, 7: 1, 6: 1}, CAPACITY)
    assert expand_bin_patterns(fixed)[0] == [14, 9, 7]


@property_test_settings
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_best_fit_on_counts_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        if feasible_loads := [load for load in loads if load + item <= CAPACITY]:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + item)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(Counter(items), CAPACITY)))
    ) == sorted(loads)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_token_ids(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    edge_case_text = (
        "ΟΔΟΣ İ it's\xa0a\x1cb e\u0301 \u0301x\x0b<|endoftext|>y 12,5 \x00 漢字\u2028z"
    )
    rows = (
        [doc(n, generate_text(n, n, "bb")) for n in range(1, 60)]
        + [doc(0, edge_case_text)]
        + edge_case_docs()
    )
    pieces = tokenize_and_split(
        with_conflicting_columns(make_corpus(spark, rows), "length"), path, 128, 0
    )
    packed = pack_pieces(with_conflicting_columns(pieces, "offset"), 128)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN)
        for row in assemble_sequences(packed).collect()
    }

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, n // 128, n, *token_ids[n : n + 128])
            for n in range(0, len(token_ids), 128)
        )
    packed_rows = packed.collect()
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_rows
    )
    total_tokens = sum(row.length for row in packed_rows)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 128
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= total_tokens / 128 + 3
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_pieces(
        tokenize_and_split(make_corpus(spark, []), path, 8, 0), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            create_literal_dataframe(
                spark, [(1, 0, 9)], "doc_id long, piece int, length long"
            ),
            8,
        )
