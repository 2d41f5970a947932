"""Test Order MinHash against a window-function reference and for its sensitivity to edits."""

import random
from statistics import fmean

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barloom.llm.fingerprints import (
    CHARACTERS,
    fingerprint_similarity,
    order_minhash,
    with_fingerprints,
)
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


def compute_similarities(spark, pairs, **minhash_options):
    pairs_df = create_literal_dataframe(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints = (order_minhash(F.col(name), **minhash_options) for name in "ab")
    return [
        similarity
        for _, similarity in collect_sorted(
            pairs_df.select("n", fingerprint_similarity(*fingerprints).alias("near"))
        )
    ]


def test_tuples_contain_lowest_ranked_kmers_in_text_order(spark):
    texts = [
        generate_text(900),
        "ka lo " * 200,
        "one",
        generate_text(30),
        generate_text(150),
    ]
    docs = make_corpus(spark, [doc(n, text) for n, text in enumerate(texts)])
    tuple_ids = spark.range(64).select(F.col("id").cast("int").alias("tuple"))
    tuple_window = Window.partitionBy("doc_id", "tuple")
    in_bucket = F.expr("shiftright(rank, 25) = tuple")
    tuple_rank = F.when(
        F.count_if(in_bucket).over(tuple_window) >= 3, F.when(in_bucket, F.col("rank"))
    )
    tuple_rank = tuple_rank.otherwise(
        F.shiftrightunsigned(F.xxhash64("tuple", "rank"), 33)
    )
    words = docs.select(
        "doc_id", F.posexplode(F.split(F.trim("text"), " ")).alias("place", "word")
    )
    next_word = F.lead("word").over(Window.partitionBy("doc_id").orderBy("place"))
    occurrence = (
        F.row_number().over(Window.partitionBy("doc_id", "kmer").orderBy("place")) - 1
    )
    tuple_hashes = (
        words.withColumn(
            "kmer", F.shiftrightunsigned(F.xxhash64("word", next_word), 33)
        )
        .withColumn(
            "rank", F.shiftrightunsigned(F.xxhash64(F.lit(0), "kmer", occurrence), 33)
        )
        .crossJoin(tuple_ids)
        .withColumn("rank", tuple_rank)
        .withColumn(
            "pick", F.row_number().over(tuple_window.orderBy(F.asc_nulls_last("rank")))
        )
        .filter("pick <= 3")
        .groupBy("doc_id", "tuple")
        .agg(
            F.xxhash64(F.sort_array(F.collect_list(F.struct("place", "kmer")))["kmer"])
        )
    )
    expected = [["00000000"] * 64 for _ in texts]
    for doc_id, tuple_id, tuple_hash in tuple_hashes.collect():
        expected[doc_id][tuple_id] = f"{tuple_hash % 2**64 >> 32:08X}"
    actual = collect_sorted(with_fingerprints(docs, picks=3), "doc_id", "fingerprint")
    assert actual == list(enumerate(map("".join, expected)))


def test_similarity_decreases_with_edit_count(spark):
    text = generate_text(2000)
    candidates = [
        replace_random_words(text, num_edits) for num_edits in (0, 20, 150, 500)
    ] + [generate_text(2000, 1, "bb")]
    similarities = compute_similarities(
        spark, [(text, candidate) for candidate in candidates]
    )
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_order_and_repetition_affect_similarity_of_equal_word_sets(spark):
    words = [f"w{n}" for n in range(3000)]
    shuffled = random.Random(0).sample(words, len(words))
    pairs = [
        (" ".join(words), " ".join(variant))
        for variant in (words[::-1], shuffled, words * 4)
    ]
    assert compute_similarities(spark, pairs, k=1, tuples=256) == pytest.approx(
        [0, 1 / 2, 1 / 16], abs=0.08
    )


def test_order_affects_similarity_of_short_texts(spark):
    texts = [[f"t{text_id}w{n}" for n in range(30)] for text_id in range(20)]
    reversed_pairs = [(" ".join(words), " ".join(words[::-1])) for words in texts]
    swapped_pairs = [
        (" ".join(words), " ".join(words[15:] + words[:15])) for words in texts
    ]
    # Both sampled k-mers must be among the 28 shared ones (out of 32) and come from the same half.
    assert fmean(compute_similarities(spark, swapped_pairs)) == pytest.approx(
        28 / 32 * 13 / 31, abs=0.05
    )
    assert set(compute_similarities(spark, reversed_pairs, k=1)) == {0}


def test_character_tokens_handle_texts_without_spaces(spark):
    text = "".join(chr(0x4E00 + n * 7 % 900) for n in range(900))
    pairs = [(text, text[:400] + "の" + text[400:]), (None, ""), ("", text)]
    near_duplicate, both_empty, one_empty = compute_similarities(
        spark, pairs, k=3, token=CHARACTERS
    )
    assert near_duplicate > 0.9 and (both_empty, one_empty) == (1, 0)


def test_handles_edge_cases_and_empty_input(spark):
    docs = with_conflicting_columns(make_corpus(spark, edge_case_docs()), "fingerprint")
    rows = with_fingerprints(docs).collect()
    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert len(rows) == len(edge_case_docs()) and {
        len(fingerprint) for fingerprint in fingerprints.values()
    } == {512}
    assert fingerprints[1000] == fingerprints[1001] == fingerprints[1002] == "0" * 512
    assert fingerprints[1006] == fingerprints[1007] != fingerprints[None]
    assert with_fingerprints(make_corpus(spark, [])).isEmpty()
