"""Pipeline that turns raw documents into packed training sequences.

The stages are quality filtering, near-duplicate removal, PII pseudonymization, weighted source
mixing and sequence packing. Each stage is materialized as Parquet in the shared directory and read
back by the next, so losing an executor requires recomputing at most part of one stage.

Every stage handles nulls in any column, texts of any length, duplicate rows and empty tables, and
drops columns outside the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.jaccard import drop_near_duplicates
from barloom.llm.mixing import mix_documents
from barloom.llm.pii import pseudonymize
from barloom.llm.recipe import (
    MIX_WEIGHTS,
    build_packing_manifest,
    get_pseudonym_key,
    fit_quality_model,
    read_corpus_table,
)
from barloom.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model fit on trusted docs in ``sf_dir``; drop texts with no words."""
    return fit_quality_model(spark, sf_dir).filter(docs.select(COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate group. Texts with no words are kept."""
    return drop_near_duplicates(docs.select(COLUMNS))


def pseudonymize_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows and the length of each text."""
    return pseudonymize(docs.select(COLUMNS), get_pseudonym_key(spark)).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, excluding texts with no words.

    Upsampled copies keep their ID, and one text per source is truncated to fit the budget.
    """
    mixed_docs = mix_documents(docs.select(COLUMNS), MIX_WEIGHTS)
    return mixed_docs.withColumn("n_chars", F.length("text").cast("long")).select(
        COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all rows, duplicates included, into sequences. Null text counts as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("pii", pseudonymize_pii),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
