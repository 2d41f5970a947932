"""Test the effect of each corpus pipeline stage, including on edge cases and empty input."""

from collections import Counter

import corpus_pipeline
from barloom.session import materialize, create_literal_dataframe
from tests.llm.builders import (
    make_corpus,
    doc,
    replace_random_words,
    edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

# Synthetic test data: an email address and a deliberately corrupted text.
ADDRESS = "jo.doe@example.com"
JUNK = generate_text(90).replace(" ", "$$$ ")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_docs = [
        doc(n, generate_text(200, n), source=("books", "web")[n % 2]) for n in range(60)
    ]
    injected_texts = [
        JUNK,
        clean_docs[40][1],
        replace_random_words(clean_docs[41][1], 1),
        f"{generate_text(200, 99)} {ADDRESS}",
    ]
    docs = make_corpus(
        spark,
        clean_docs
        + [doc(*row) for row in enumerate(injected_texts, start=100)]
        + edge_case_docs(),
    )
    labels = [(n, 1, None) for n in range(30)] + [(100, 0, 0), (1003, None, 0)]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = create_literal_dataframe(
        spark, labels, "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_corpus(spark, []).dtypes
        docs = materialize(stage(spark, with_conflicting_columns(docs), str(tmp_path)))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, pseudonymized, mixed, packed = stage_outputs

    expected_ids = [*range(60), 103, 1003, 1006, None]
    assert Counter(row.doc_id for row in filtered if row.doc_id != 1004) == Counter(
        [*expected_ids, 101, 102, 1006, 1007]
    )
    assert Counter(row.doc_id for row in deduplicated if row.doc_id != 1004) == Counter(
        expected_ids
    )
    assert [row.doc_id for row in set(deduplicated) - set(pseudonymized)] == [
        103
    ] and len(pseudonymized) == len(deduplicated)
    assert not any(ADDRESS in row.text for row in pseudonymized)
    repeat_counts = Counter(row.doc_id for row in mixed)
    assert repeat_counts[0] == 3 and all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == repeat_counts


def test_empty_input_produces_no_sequences(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    empty_labels_df = create_literal_dataframe(
        spark, [], "doc_id long, quality int, toxic int"
    )
    empty_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
