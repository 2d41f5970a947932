"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.frames import repartition_if_small
from barloom.llm.jaccard import jaccard_classes
from barloom.llm.language import LanguageModel
from barloom.llm.mixing import plan_mix, word_count
from barloom.llm.pii import pseudonymize
from barloom.llm.recipe import (
    MIX_WEIGHTS,
    NEIGHBOURS,
    QUANTIZATION_SCALE,
    QUERY_EVERY,
    SHARDS,
    build_packing_manifest,
    get_pseudonym_key,
    fit_quality_model,
    read_corpus_table,
    build_url_rules,
)
from barloom.llm.search import quantize_vectors, top_k
from barloom.llm.sharding import assign_shards
from barloom.llm.urls import apply_url_rules
from barloom.session import checkpoint_dataframe


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under the trusted-text model and whether to keep it."""
    return fit_quality_model(spark, data_dir).judge(
        read_corpus_table(spark, data_dir, "documents")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding by inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = quantize_vectors(embeddings, "vec_id", "embedding", QUANTIZATION_SCALE)
    query_vectors = vectors.filter(F.col("id") % QUERY_EVERY == 0)
    return top_k(query_vectors, vectors, NEIGHBOURS).withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    sizes_df = (
        repartition_if_small(docs)
        .withColumn("size", word_count(F.col("text")))
        .drop("text")
    )
    plan_df = plan_mix(checkpoint_dataframe(sizes_df), MIX_WEIGHTS)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_classes(read_corpus_table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for shard verification."""
    content = F.ifnull(F.col("text"), F.lit("")).cast("binary")
    metadata_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    # Shards are balanced by row count, so adding a shard would redistribute all rows.
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(checkpoint_dataframe(metadata_df), SHARDS)
    return sharded_df.select(
        *metadata_df.columns, strategy, "shard", "slot", grown_shard, "row_number"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.identify(
        docs.select("doc_id", is_held_out.alias("held_out"), "text")
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, build_url_rules(spark)).drop("url")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with a count per PII type."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(repartition_if_small(docs), get_pseudonym_key(spark))
