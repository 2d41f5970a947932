"""Self-join of documents on the Jaccard similarity of their word shingles.

Documents are first deduplicated by shingle set. The Chosen Path search then clusters the sets into
candidate groups, and exact similarities within each group determine the links. Only candidate
texts are read a second time and shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.chosen_path import ChosenPath
from barloom.llm.components import connected_components
from barloom.llm.frames import (
    ROW,
    nest_input_columns,
    document_key,
    limit_arrow_batch_size,
    broadcast_if_small,
    repartition_if_small,
    unnest_input_columns,
)
from barloom.llm.links import find_exact_links
from barloom.llm.shingles import (
    SKETCH_TOKENS,
    minhash_sketches,
    hash_sets,
    shingle_sets,
)
from barloom.llm.words import pack_arrays, iter_text_blocks
from barloom.session import checkpoint_dataframe, materialize

SHINGLE_WORDS = 5


def jaccard_classes(
    docs: DataFrame, search: ChosenPath = ChosenPath(), width: int = SHINGLE_WORDS
) -> DataFrame:
    """Assign each row to a near-duplicate class, returning ``doc_id``, ``class_id`` and ``links``.

    Two rows are linked if the Jaccard similarity of their full-text shingles meets the search
    threshold. ``links`` is the number of directly linked rows, and ``class_id`` is the smallest id
    in the connected component. There are no false positives apart from 64-bit hash collisions, and
    false negatives are bounded by the search's recall.

    Case and whitespace are normalized, and a text shorter than ``width`` words is a single shingle.
    Null texts and texts with no words have no links. Duplicate rows are linked to each other, and
    ``class_id`` is null only if every id in the class is null. Empty input gives empty output, and
    other columns are ignored.
    """
    return _assign_classes(docs, search, width, counting=True).select(
        "doc_id", "class_id", "links"
    )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPath = ChosenPath(), width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_classes`` class, with all its columns.

    If that row has duplicates, one copy is kept. Rows with no words have no class and are all kept.
    """
    linked = _assign_classes(docs, search, width, counting=False).filter(
        F.col("links") > 0
    )
    is_canonical = (F.col("doc_key") == F.col("leader_key")).alias("stays")
    key_counts = linked.groupBy("doc_key", is_canonical).count()
    duplicate_keys = broadcast_if_small(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )

    keyed = nest_input_columns(docs, doc_key=document_key())
    canonical_copies = keyed.join(duplicate_keys.filter("stays"), "doc_key", "semi")
    deduped = canonical_copies.groupBy("doc_key").agg(
        F.min_by(ROW, F.col(ROW).cast("string")).alias(ROW)
    )
    return unnest_input_columns(
        keyed.join(duplicate_keys, "doc_key", "anti").unionByName(deduped)
    )


def _assign_classes(
    docs: DataFrame, search: ChosenPath, width: int, counting: bool
) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"),
        document_key().alias("doc_key"),
        F.make_valid_utf8("text").alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, width, search.seed))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")
    sets = materialize(
        sketches.filter(F.col("size") > 0)
        .groupBy("set_id")
        .agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("leader"),
            F.first("size").alias("size"),
            F.first("sketch").alias("sketch"),
        )
    )

    groups = connected_components(search.candidate_links(sets)).toDF("set_id", "group")
    candidates = sets.select("set_id", "copies", "size", "leader.doc_key").join(
        groups, "set_id"
    )
    candidates = checkpoint_dataframe(candidates)
    edges = checkpoint_dataframe(
        find_exact_links(texts, candidates, search.threshold, width, counting)
    )
    roots = connected_components(edges).toDF("set_id", "root")
    link_counts = edges.groupBy(F.col("node").alias("set_id")).agg(
        F.sum("links").alias("links")
    )

    linked = checkpoint_dataframe(
        sets.select("set_id", "copies", "leader")
        .join(roots.join(link_counts, "set_id"), "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
        .withColumn("links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter(F.col("links") > 0)
    )
    canonical_docs = broadcast_if_small(
        linked.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    assignments = (
        linked.drop("leader")
        .join(canonical_docs, "root")
        .select("set_id", "leader", "links")
    )
    return sketches.join(broadcast_if_small(assignments), "set_id", "left").select(
        "doc_id",
        "doc_key",
        F.coalesce("leader.doc_id", "doc_id").alias("class_id"),
        F.col("leader.doc_key").alias("leader_key"),
        F.zeroifnull("links").alias("links"),
    )


def _compute_sketches(texts: DataFrame, width: int, seed: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, offsets = shingle_sets(block["text"], width)
            tokens = minhash_sketches(shingles, offsets, seed).ravel()
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "doc_key": block["doc_key"],
                    "set_id": hash_sets(shingles, offsets),
                    "size": np.diff(offsets),
                    "sketch": pack_arrays(
                        tokens, np.arange(len(block) + 1) * SKETCH_TOKENS
                    ),
                }
            )

    schema = "doc_id long, doc_key long, set_id long, size long, sketch binary"
    return limit_arrow_batch_size(repartition_if_small(texts)).mapInArrow(
        sketch_batches, schema
    )
