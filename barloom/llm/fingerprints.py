"""Order MinHash fingerprints (Marçais et al., 2019), a locality-sensitive hash for edit distance.

Standard MinHash treats a text as a set of k-mers. Here each k-mer is tagged with its occurrence
number, and the few with the lowest hashes are kept in text order, so both repetition and order
affect the fingerprint. As in one-permutation hashing, a single hash assigns the k-mers to buckets,
one per tuple, and ranks them within each bucket. A long text therefore costs two sorts regardless
of the number of tuples. If a bucket has too few k-mers to capture their order, its tuple falls back
to selecting from all k-mers with a tuple-specific hash. No shuffle is required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import count_below, evaluate_once

WORDS, CHARACTERS = r"\S+", r"(?s)."

_TUPLE_DIGITS = 8
_EMPTY_TUPLE = "0" * _TUPLE_DIGITS


def with_fingerprints(docs: DataFrame, **minhash_options) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the ``order_minhash`` of ``text``.

    The transformation is row-wise, so duplicate rows, empty tables and other columns are preserved.
    """
    return docs.withColumn(
        "fingerprint", order_minhash(F.col("text"), **minhash_options)
    )


def order_minhash(
    text: Column,
    k: int = 2,
    picks: int = 2,
    tuples: int = 64,
    token: str = WORDS,
    seed: int = 0,
) -> Column:
    """Compute the fingerprint of a text of any length, as eight hex digits per tuple.

    A k-mer is ``k`` consecutive matches of the regex ``token``, or fewer at the end of the text.
    Each tuple hashes its ``picks`` lowest-ranked k-mers in text order, or all k-mers if the text
    has fewer. Null is treated as the empty string, whose fingerprint is all zeros.
    """
    if min(k, picks, tuples) < 1:
        raise ValueError("k, picks and tuples must be at least 1")
    bucket_width = (1 << 31) // tuples

    def build_sorted_kmers(tokens: Column) -> Column:
        def hash_kmer(first_token: Column, position: Column) -> Column:
            next_tokens = [F.get(tokens, position + offset) for offset in range(1, k)]
            return _pack_hash_and_index(F.xxhash64(first_token, *next_tokens), position)

        return F.sort_array(F.transform(tokens, hash_kmer))

    def build_sorted_ranks(kmers: Column) -> Column:
        def rank_kmer(kmer: Column, index: Column) -> Column:
            is_repeat = _unpack_hash(F.get(kmers, index - 1)) == _unpack_hash(kmer)
            first_index = count_below(kmers, F.shiftleft(_unpack_hash(kmer), 32))
            occurrence = F.when(is_repeat, index - first_index).otherwise(0)
            return _pack_hash_and_index(
                F.xxhash64(F.lit(seed), _unpack_hash(kmer), occurrence), index
            )

        return F.sort_array(F.transform(kmers, rank_kmer))

    def build_signature(kmers: Column, ranks: Column) -> Column:
        def build_tuple(tuple_index: Column) -> Column:
            bucket_start = tuple_index.cast("long") * bucket_width
            lowest_ranks = F.slice(
                ranks, count_below(ranks, F.shiftleft(bucket_start, 32)) + 1, picks
            )
            bucket_ranks = F.filter(
                lowest_ranks,
                lambda rank: _unpack_hash(rank) < bucket_start + bucket_width,
            )

            def rehash_rank(rank: Column) -> Column:
                return _pack_hash_and_index(
                    F.xxhash64(tuple_index, _unpack_hash(rank)), _unpack_index(rank)
                )

            fallback = F.slice(F.sort_array(F.transform(ranks, rehash_rank)), 1, picks)
            selected = evaluate_once(
                bucket_ranks,
                lambda arr: F.when(F.size(arr) == picks, arr).otherwise(fallback),
            )
            return evaluate_once(
                F.transform(selected, lambda rank: F.get(kmers, _unpack_index(rank))),
                _hash_tuple,
            )

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.lit(tuples - 1)), build_tuple), ""
        )

    tokens = F.regexp_extract_all(F.ifnull(text, F.lit("")), F.lit(token), 0)
    return evaluate_once(
        evaluate_once(tokens, build_sorted_kmers),
        lambda kmers: evaluate_once(
            build_sorted_ranks(kmers), lambda ranks: build_signature(kmers, ranks)
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples, ignoring those empty in both; 1 if all are empty."""

    def split_tuples(fingerprint: Column) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit(f".{{{_TUPLE_DIGITS}}}"), 0)

    def compare_tuples(left_tuple: Column, right_tuple: Column) -> Column:
        return F.when(
            (left_tuple != _EMPTY_TUPLE) | (right_tuple != _EMPTY_TUPLE),
            left_tuple == right_tuple,
        )

    def compute_match_rate(matches: Column) -> Column:
        match_count = F.size(F.filter(matches, lambda is_match: is_match))
        return F.when(F.size(matches) == 0, 1.0).otherwise(
            match_count / F.array_size(matches)
        )

    return evaluate_once(
        F.array_compact(
            F.zip_with(split_tuples(left), split_tuples(right), compare_tuples)
        ),
        compute_match_rate,
    )


def _hash_tuple(kmers: Column) -> Column:
    indexed_hashes = F.transform(
        kmers,
        lambda kmer: F.struct(_unpack_index(kmer), _unpack_hash(kmer).alias("hash")),
    )
    hex_digest = F.lpad(
        F.hex(_unpack_hash(F.xxhash64(F.sort_array(indexed_hashes)["hash"]))),
        _TUPLE_DIGITS,
        "0",
    )
    return F.when(F.size(kmers) > 0, hex_digest).otherwise(_EMPTY_TUPLE)


def _pack_hash_and_index(hash_value: Column, index: Column) -> Column:
    """Pack 31 hash bits (high) and an array index (low) into a long that sorts by hash first."""
    return F.shiftleft(F.shiftrightunsigned(hash_value, 33), 32).bitwiseOR(
        index.cast("long")
    )


def _unpack_hash(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 32)


def _unpack_index(packed: Column) -> Column:
    return packed.bitwiseAND((1 << 32) - 1).cast("int")
