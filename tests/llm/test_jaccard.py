"""The Chosen Path join against comparing all pairs."""

from collections import Counter
from unittest import mock

import numpy as np
import pytest

from barloom.llm.chosen_path import ChosenPath
from barloom.llm.components import connected_components
from barloom.llm.jaccard import drop_near_duplicates, jaccard_classes
from barloom.llm.links import find_exact_links
from barloom.session import create_literal_dataframe
from tests.builders import collect_sorted
from tests.llm.builders import (
    make_corpus,
    doc,
    replace_random_words,
    edge_case_docs,
    generate_text,
    with_conflicting_columns,
)


def brute_force_clusters(rows):
    def shingles(text):
        words = (text or "").lower().split()
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    sets = [shingles(text) for _, text, *_ in rows]
    near = np.array(
        [
            [
                bool(a) and 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))
                for b in sets
            ]
            for a in sets
        ]
    )
    reached = near | np.eye(len(rows), dtype=bool)
    for _ in range(len(rows).bit_length()):
        reached = reached @ reached
    for (doc_id, *_), links, members in zip(rows, near, reached, strict=True):
        ids = [rows[n][0] for n in np.flatnonzero(members) if rows[n][0] is not None]
        yield doc_id, min(ids, default=None), max(int(links.sum()) - 1, 0)


@pytest.fixture(scope="module")
def rows():
    chain = [generate_text(400, 1)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 3, step))
    crowd = [replace_random_words(generate_text(300, 2), 1, seed) for seed in range(70)]
    crowd += [
        replace_random_words(generate_text(300, 2), 2 + seed % 7, seed)
        for seed in range(70, 115)
    ] + crowd[:3]
    sharing = [
        f"{generate_text(60, 3)} {generate_text(40 + seed, seed)}"
        for seed in range(10, 70)
    ]
    copies = [generate_text(90, 4)] * 30 + [
        generate_text(90, 4).upper().replace(" ", "\n"),
        "ka lo",
        "Ka  lo",
        "lo ka",
    ]
    return [
        doc(*row) for row in enumerate(sharing + crowd + copies + chain)
    ] + edge_case_docs()


def test_classes_and_links_equal_those_of_all_pairs(spark, rows):
    docs = with_conflicting_columns(make_corpus(spark, rows), "links", "set_id", "size")
    assert Counter(map(tuple, jaccard_classes(docs).collect())) == Counter(
        brute_force_clusters(rows)
    )


def test_buckets_beyond_a_task_and_groups_beyond_a_tile_give_the_same(spark, rows):
    search = ChosenPath(leaf_size=4, task_size=20, max_depth=3)
    with mock.patch.multiple("barloom.llm.links", _BLOCK_SETS=20, _COLUMNS_AT_ONCE=100):
        found = jaccard_classes(make_corpus(spark, rows), search).collect()
    assert Counter(map(tuple, found)) == Counter(brute_force_clusters(rows))


def test_a_crowd_of_near_copies_is_counted_without_any_tile(spark):
    crowd = [
        (0, n, n, 296, 2, replace_random_words(generate_text(300, 2), 2, n))
        for n in range(200)
    ]
    strangers = [(1, n, n, 46, 1, generate_text(50, n)) for n in range(200, 260)]
    columns = (
        "group long, set_id long, doc_key long, size long, copies long, text string"
    )
    sets = create_literal_dataframe(spark, crowd + strangers, columns)
    with mock.patch("barloom.llm.links._BLOCK_SETS", 20):
        found = find_exact_links(
            sets.select("doc_key", "text"), sets.drop("text"), 0.8, 5
        )
    assert collect_sorted(found) == [(n, 0, 2 * 199) for n in range(200)]


def test_a_loose_crowd_becomes_one_class_without_any_tile(spark):
    crowd = [
        (0, n, n, 296, 1, replace_random_words(generate_text(300, 2), 6 if n else 0, n))
        for n in range(200)
    ]
    columns = (
        "group long, set_id long, doc_key long, size long, copies long, text string"
    )
    sets = create_literal_dataframe(spark, crowd, columns)
    with mock.patch("barloom.llm.links._BLOCK_SETS", 20):
        texts = sets.select("doc_key", "text")
        found = find_exact_links(texts, sets.drop("text"), 0.8, 5, counting=False)
    assert collect_sorted(found, "node", "other") == [(n, 0) for n in range(200)]


def test_pairs_on_the_threshold_reach_the_recall_and_none_below_is_linked(spark):
    def words(pair, count):
        return " ".join(f"w{pair}x{n}" for n in range(count))

    sizes = [(54, 44)] * 400 + [(54, 43)] * 100
    rows = [
        doc(2 * n + side, words(n, both[side]))
        for n, both in enumerate(sizes)
        for side in (0, 1)
    ]
    links = [
        links
        for _, links in collect_sorted(
            jaccard_classes(make_corpus(spark, rows)), "doc_id", "links"
        )
    ]
    assert np.mean(links[:800]) >= ChosenPath.recall and not any(links[800:])


@pytest.mark.parametrize("block_sets", [1000, 5])
def test_one_row_of_each_class_stays(spark, rows, block_sets):
    docs = with_conflicting_columns(make_corpus(spark, rows), "stays")
    with mock.patch("barloom.llm.links._BLOCK_SETS", block_sets):
        kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    leaders = {class_id for _, class_id, _ in brute_force_clusters(rows)}
    assert Counter(row.doc_id for row in kept.collect()) == Counter(leaders)


def test_an_empty_table(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_a_long_path_is_one_component(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    links = [*zip(path, path[1:], strict=False), (90, 91), (91, 90), (99, 99)]
    found = connected_components(
        create_literal_dataframe(spark, links, "node long, other long")
    )
    assert collect_sorted(found) == [
        *((node, 0) for node in range(60)),
        (90, 90),
        (91, 90),
    ]
