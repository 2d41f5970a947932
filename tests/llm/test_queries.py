"""Test the corpus queries on the sample tables against SQL, labels and reference calculations."""

import zlib

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from barloom.llm import queries, queries_sql
from tests.comparing import assert_same_rows
from tests.llm.builders import passes_luhn


@pytest.fixture(scope="module")
def documents(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


def to_pandas_by_doc_id(df):
    return df.toPandas().set_index("doc_id").sort_index()


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (queries.nearest_vectors, "embeddings", queries_sql.NEAREST_VECTORS),
        (queries.url_verdicts, "pages", queries_sql.URL_VERDICTS),
    ],
    ids=["nearest_vectors", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, data_dir, query, table, statement):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        assert_same_rows(
            query(spark, data_dir).toArrow(), pa.table(connection.sql(statement))
        )


def test_quality_predictions_match_labels(spark, data_dir):
    labels = pd.read_parquet(f"{data_dir}/labels.parquet").set_index("doc_id")
    keep_rate = (
        to_pandas_by_doc_id(queries.quality_scores(spark, data_dir))
        .keep.groupby(labels.quality)
        .mean()
    )
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.3


def test_language_detection_is_accurate_on_held_out_documents(
    spark, data_dir, documents
):
    predictions = to_pandas_by_doc_id(queries.document_languages(spark, data_dir))
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in documents.index
    ]
    assert (predictions.lang_pred == documents.lang)[predictions.held_out].mean() > 0.95


def test_source_mix_preserves_total_word_count(spark, data_dir, documents):
    mix = to_pandas_by_doc_id(queries.source_mix(spark, data_dir))
    assert mix["size"].tolist() == [
        len(text.encode().split()) for text in documents.text
    ]
    assert mix.taken.sum() == pytest.approx(
        mix["size"].sum(), abs=mix.source.nunique() / 2
    )


def test_packed_sequences_are_nearly_full(spark, data_dir, documents):
    chunks = to_pandas_by_doc_id(queries.packed_sequences(spark, data_dir))
    assert chunks.index.unique().equals(documents.index)
    assert chunks.sequence_id.nunique() <= chunks.length.sum() / 2048 * 1.02 + 1


def test_exact_duplicates_share_a_class_id(spark, data_dir, documents):
    classes = to_pandas_by_doc_id(queries.near_duplicate_classes(spark, data_dir))
    assert (classes.class_id.groupby(documents.text).nunique() == 1).all()
    assert (classes.links >= documents.groupby("text").text.transform("size") - 1).all()


def test_shard_metadata_matches_documents(spark, data_dir, documents):
    shards = to_pandas_by_doc_id(queries.shuffled_shards(spark, data_dir))
    assert shards.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in documents.text
    ]
    assert shards["size"].tolist() == [
        len(text.encode()) + 1 for text in documents.text
    ]
    assert shards.shard.value_counts().tolist() == [len(documents) // 8] * 8


def test_pseudonymization_changes_only_texts_with_pii(spark, data_dir, documents):
    pseudonymized = to_pandas_by_doc_id(queries.pseudonymized_texts(spark, data_dir))
    matches = documents.text.str.findall(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\d+\.\d+\.\d+\.\d+|555-\d{4}"
    )
    values = matches.explode().dropna()
    is_pii = values.map(lambda value: not value.isdigit() or passes_luhn(value))
    assert [
        value not in pseudonymized.text[doc_id] for doc_id, value in values.items()
    ] == is_pii.tolist()
    assert set(pseudonymized.index[pseudonymized.text != documents.text]) == set(
        values.index[is_pii]
    )
