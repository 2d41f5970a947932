"""Test source mixing against a reference implementation of target redistribution."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from barloom.llm.mixing import mix_documents, plan_mix, word_count
from barloom.session import create_literal_dataframe
from tests.builders import collect_sorted
from tests.llm.builders import (
    make_corpus,
    doc,
    edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_source_targets(sizes, weights, budget):
    targets, uncapped_sources = dict.fromkeys(sizes, 0), {
        name for name in sizes if weights[name]
    }
    while uncapped_sources:
        budget_per_weight = budget / sum(weights[name] for name in uncapped_sources)
        targets |= {
            name: min(budget_per_weight * weights[name], 3 * sizes[name])
            for name in uncapped_sources
        }
        if not (
            capped_sources := {
                name for name in uncapped_sources if targets[name] == 3 * sizes[name]
            }
        ):
            break
        budget, uncapped_sources = (
            budget - sum(targets[name] for name in capped_sources),
            uncapped_sources - capped_sources,
        )
    return targets


@pytest.mark.parametrize(
    ("weights", "expected", "share"),
    [
        ((5, 2, 1), {"B": 5, "a": 2, "hot": 1, "void": 5, "é": 2, None: 1}, 1.0),
        ({"a": 1, None: 3}, {"a": 1, None: 3}, 0.05),
        ({"B": 1}, {"B": 1}, 9.0),
    ],
)
def test_allocates_exact_budget_per_source(spark, weights, expected, share):
    sources = ["hot"] * 600 + ["a"] * 90 + ["é"] * 70 + [None] * 50 + ["B"] * 5
    rows = [(n, source, n % 23) for n, source in enumerate(sources)]
    rows += [rows[7], (None, "a", 4), (9000, "void", None)]
    plan = plan_mix(
        create_literal_dataframe(spark, rows, DOC_SIZES_SCHEMA), weights, share
    ).collect()

    sizes = {
        source: sum(row[2] or 0 for row in rows if row[1] == source)
        for _, source, _ in rows
    }
    targets = reference_source_targets(
        sizes, Counter(expected), share * sum(sizes.values())
    )
    assert len(plan) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == int(target + 0.5)
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(n % 1 > 0 for n in epochs) <= 1
        )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    def collect_plan(session, seed):
        doc_sizes = create_literal_dataframe(
            session, [(n, f"s{n % 2}", 1 + n % 5) for n in range(300)], DOC_SIZES_SCHEMA
        )
        return collect_sorted(plan_mix(doc_sizes, (5, 2), seed=seed))

    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", 1)
    assert (
        collect_plan(spark, 0)
        == collect_plan(single_partition_session, 0)
        != collect_plan(spark, 1)
    )


def test_mixed_corpus_matches_planned_word_counts(spark):
    rows = [
        doc(n, "\n " + generate_text(30 + n, n), source="books") for n in range(40)
    ] + edge_case_docs()
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "size", "taken", "epoch", "doc"
    )
    mixed = mix_documents(docs, (5, 2, 1)).collect()
    plan = plan_mix(docs.withColumn("size", word_count(F.col("text"))), (5, 2, 1))

    texts_by_id = {row[0]: row[1] for row in rows}
    word_counts = Counter()
    for row in mixed:
        assert (
            texts_by_id[row.doc_id].startswith(row.text)
            and row.taken == "mine"
            and row.epoch < 3
        )
        word_counts[row.doc_id] += len(row.text.split())
    assert word_counts == +Counter(dict(plan.groupBy("doc_id").sum("taken").collect()))


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts = ["a\x0bb\x0cc\rd\te\nf g", "a\xa0b\u2003c\x1cd", None, " "]
    df = make_corpus(spark, [doc(*row) for row in enumerate(texts)])
    df = df.select("doc_id", word_count(F.col("text")).alias("size"))
    assert [size for _, size in collect_sorted(df)] == [7, 1, 0, 0]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_documents(make_corpus(spark, []), (1,)).isEmpty()
    with pytest.raises(ValueError, match="weight"):
        mix_documents(make_corpus(spark, []), (1, -1))
