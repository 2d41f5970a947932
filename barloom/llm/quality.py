"""Quality classification by perplexity under a Kneser-Ney trigram model trained on trusted text.

Words keep their case and punctuation and are identified by 64-bit hashes. Every training word,
however rare, has its own symbol. An out-of-vocabulary (OOV) word is scored as the unknown token,
with penalties for its shape ('Aa,' for 'Hello,') and its spelling (the mean log probability of its
byte pairs). It therefore scores worse than any known word, an unusual name scores better than
gibberish, and no single long word can dominate a document's score.

The vocabulary is broadcast so that tasks can score unigrams locally. Higher-order n-grams are never
broadcast; their counts are sharded by the middle word. Each block of documents sends its sorted,
compressed trigram counts to every shard, where they are merged during fitting or reduced to one sum
per document during scoring. A large corpus is scored in multiple passes, so that only some of those
counts are on disk at a time.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import (
    nest_input_columns,
    document_key,
    limit_arrow_batch_size,
    long_array,
    broadcast_if_small,
    repartition_if_small,
    sample_texts,
    unnest_input_columns,
)
from barloom.llm.kneser_ney import FIRST_SYMBOL, START, ngram_columns
from barloom.llm.trigram_shards import (
    COUNT_CAP,
    Counted,
    Shard,
    Smoothing,
    compress_array,
    counts_of_counts,
    discounts,
    decompress_array,
    low_bits,
    merge_counts,
    run_starts,
    shares,
    pack_bits,
)
from barloom.llm.words import mix64, concat_text_bytes, iter_text_blocks, hash_words
from barloom.session import checkpoint_dataframe, materialize, settle

ORDER = 3
UNKNOWN = FIRST_SYMBOL

_BYTE_PAIRS = 1 << 16
_MIN_SHARDS = 7
_GRAMS_PER_SHARD = 1_000_000
# Target bytes of text scored against one shard replica. Its n-grams take about half as many bytes.
_TEXT_BYTES_PER_GROUP = 48 << 20
_REQUEST_BLOCK_BYTES = 4 << 20
# Each scoring pass rescans the corpus to select its documents, so keep the number of passes low.
_LEAST_TEXT_BYTES_PER_TURN = 32 << 20
_MOST_TURNS = 4

_SHARD_SCHEMA = "shard long, steps binary, firsts binary, counts binary"
_REQUEST_SCHEMA = (
    f"{_SHARD_SCHEMA}, docs binary, lane long, block long, doc_keys binary, sums binary"
)
_RESPONSE_SCHEMA = "block long, doc_keys binary, sums binary, gains binary"
_DOCUMENT_SUMS_SCHEMA = (
    "doc_key long, log_probability double, tokens double, kinds double, copies double"
)


@dataclass(frozen=True)
class OutlierFences:
    """Settings for deriving per-language outlier thresholds from quantiles.

    On a log scale, the perplexity threshold is ``spread`` interquartile ranges above the upper
    quartile, clamped between ``least_ratio`` and ``most_ratio`` times the median. Perplexity cannot
    detect text that repeats likely words, so a document's distinct trigram ratio must also be at
    least ``variety_share`` times the median. Languages with fewer than ``least_documents``
    documents fall back to the global quantiles.
    """

    spread: float = 3.0
    least_ratio: float = 4.0
    most_ratio: float = 16.0
    variety_share: float = 0.25
    least_documents: int = 20


@dataclass(frozen=True)
class TrainingSample:
    """Sampling settings for training a trial model on a subset of the trusted texts.

    ``share`` is the sampling fraction; ``least_documents`` and ``max_documents`` bound the size.
    """

    share: float = 0.05
    least_documents: int = 2000
    max_documents: int = 50_000

    def size(self, trusted_rows: int) -> int:
        """Return the maximum sample size for the given number of trusted rows."""
        target_size = max(math.ceil(self.share * trusted_rows), self.least_documents)
        return min(target_size, self.max_documents)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: vocabulary, shape and byte-pair counts, trigram shards and text hashes."""

    vocabulary: np.ndarray
    shapes: pd.Series
    spelling: np.ndarray
    counts: DataFrame
    # Fraction of the training tokens assigned to each shard.
    loads: np.ndarray
    smoothing: Smoothing
    seen: DataFrame
    # Broadcast once and reused by all jobs: the vocabulary, and (smoothing, shapes, spelling).
    shared: tuple[Broadcast, Broadcast]

    @classmethod
    def fit(
        cls, trusted_df: DataFrame, sample: TrainingSample | None = None
    ) -> "QualityModel":
        """Fit on all words and n-grams of the deduplicated trusted texts, without truncation.

        A hash-based sample is used only if ``sample`` is given. Texts with no words are ignored.
        With no training text, all words are equally likely.
        """
        non_blank_df = trusted_df.where(F.col("text").rlike(r"\S")).select(
            F.lit(0).alias("model"), "text"
        )
        if sample is None:
            texts = _deduplicate_texts(non_blank_df)
        else:
            texts = sample_texts(non_blank_df, "model", sample.size(trusted_df.count()))
        vocabulary, word_counts, shapes = _build_vocabulary(texts)
        shards = max(_MIN_SHARDS, int(word_counts.sum()) // _GRAMS_PER_SHARD)
        shard_ids = (np.arange(len(word_counts)) + UNKNOWN + 1) % shards
        loads = np.bincount(shard_ids, word_counts, shards) / max(word_counts.sum(), 1)

        sc = trusted_df.sparkSession.sparkContext
        words = sc.broadcast(pd.Index(vocabulary))
        count_trigrams = partial(_count_block_trigrams, words=words, shards=shards)
        partial_counts = texts.mapInArrow(count_trigrams, _SHARD_SCHEMA).repartition(
            shards, "shard"
        )
        counts = settle(
            partial_counts.groupBy("shard").applyInArrow(
                _merge_shard_counts, _SHARD_SCHEMA
            )
        )
        smoothing = _estimate_smoothing(counts, len(vocabulary))
        spelling = _count_byte_pairs(texts)
        training_keys = texts.select(F.xxhash64("text").alias("text_key"))
        broadcasts = words, sc.broadcast((smoothing, shapes, spelling))
        return cls(
            vocabulary,
            shapes,
            spelling,
            counts,
            loads,
            smoothing,
            training_keys,
            broadcasts,
        )

    @property
    def weights(self) -> DataFrame:
        """Each training trigram's symbols and contribution to its last word's log probability."""
        smoothing = self.smoothing
        bits = _bits(len(self.vocabulary))
        shards = len(self.loads)

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                trigrams = Counted.unpacked(row)
                symbols = (
                    trigrams.firsts,
                    (trigrams.pairs >> bits) * shards + row["shard"],
                )
                columns = [*np.array(symbols, np.int64), low_bits(trigrams.pairs, bits)]
                columns.append(Shard(trigrams, smoothing, bits).gains(trigrams))
                yield pa.record_batch(columns, ["first", "middle", "last", "weight"])

        return self.counts.mapInArrow(
            compute_weights, "first long, middle long, last long, weight double"
        )

    def judge(
        self, docs: DataFrame, fences: OutlierFences = OutlierFences()
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``lang``, metrics, language thresholds and ``keep`` flag.

        ``tokens`` counts the words plus one end-of-text token; ``variety`` is the number of
        distinct trigrams per token. Quantiles are computed over all distinct texts outside the
        training set, with a rank error of 0.01 percent. If there are no such texts, no thresholds
        apply. A text exactly at a threshold is kept.

        Null texts and texts with no words have no perplexity and are rejected. A null language
        forms its own group, and a null ID does not affect the result. Duplicate rows get the same
        result, empty input gives empty output, and other columns are ignored.
        """
        return self._verdicts(docs, fences).drop("doc_key")

    def filter(
        self, docs: DataFrame, fences: OutlierFences = OutlierFences()
    ) -> DataFrame:
        """Return the rows of ``docs`` that ``judge`` accepts, preserving all columns."""
        rejected_keys = (
            self._verdicts(docs, fences).where(~F.col("keep")).select("doc_key")
        )
        keyed_df = nest_input_columns(docs, doc_key=document_key())
        return unnest_input_columns(
            keyed_df.join(broadcast_if_small(rejected_keys), "doc_key", "anti")
        )

    def _verdicts(self, docs: DataFrame, fences: OutlierFences) -> DataFrame:
        keyed_df = docs.select(
            "doc_id", "lang", "text", document_key().alias("doc_key")
        )
        metadata_columns = {
            "text_key": F.xxhash64("text"),
            "bytes": F.octet_length("text"),
        }
        metadata_df = checkpoint_dataframe(
            keyed_df.withColumns(metadata_columns).drop("text")
        )
        (text_bytes,) = metadata_df.agg(F.zeroifnull(F.sum("bytes"))).first()
        metrics_df = self._figures_in_turns(
            keyed_df.select("doc_key", "text"), text_bytes
        )
        language_key = F.xxhash64("lang").alias("language")
        scored_df = checkpoint_dataframe(
            metadata_df.join(metrics_df, "doc_key").select("*", language_key)
        )

        unseen_df = scored_df.join(broadcast_if_small(self.seen), "text_key", "anti")
        with_thresholds_df = _with_thresholds(scored_df, unseen_df, fences)
        is_outlier = (F.col("perplexity") > F.col("max_perplexity")) | (
            F.col("variety") < F.col("min_variety")
        )
        keep = F.col("perplexity").isNotNull() & ~F.ifnull(is_outlier, F.lit(False))
        metric_columns = (
            "tokens",
            "perplexity",
            "variety",
            "max_perplexity",
            "min_variety",
        )
        return with_thresholds_df.select(
            "doc_key", "doc_id", "lang", *metric_columns, keep.alias("keep")
        )

    def _figures_in_turns(self, texts: DataFrame, text_bytes: int) -> DataFrame:
        """Compute document metrics in passes, releasing shuffle data between passes."""
        num_passes = min(max(text_bytes // _LEAST_TEXT_BYTES_PER_TURN, 1), _MOST_TURNS)
        splits = (
            texts.where(F.pmod("doc_key", num_passes) == i) for i in range(num_passes)
        )
        metrics_dfs = [
            settle(self._figures(split, text_bytes // num_passes)) for split in splits
        ]
        return reduce(DataFrame.union, metrics_dfs)

    def _figures(self, texts: DataFrame, text_bytes: int) -> DataFrame:
        """Join the documents' n-gram counts to the model shards and aggregate per document.

        To limit skew, each shard is replicated across enough salt values (``lane``) to keep its
        groups small, so shards with frequent words get more replicas. Responses are compressed and
        aggregated per block.
        """
        replica_counts = (
            np.ceil(self.loads * text_bytes / _TEXT_BYTES_PER_GROUP).clip(1).astype(int)
        )
        (words, weights), bits = self.shared, _bits(len(self.vocabulary))
        build_requests = partial(
            _build_requests, words=words, weights=weights, lanes=replica_counts.tolist()
        )
        requests = limit_arrow_batch_size(repartition_if_small(texts)).mapInArrow(
            build_requests, _REQUEST_SCHEMA
        )
        max_salt = (
            F.get(long_array(replica_counts.tolist()), F.col("shard").cast("int")) - 1
        )
        replicas = self.counts.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), max_salt))
        )

        def score_group(request_table: pa.Table, shard_table: pa.Table) -> pa.Table:
            smoothing, *_ = weights.value
            return _score_requests(request_table, shard_table, smoothing, bits)

        sums = (
            requests.groupBy("shard", "lane")
            .cogroup(replicas.groupBy("shard", "lane"))
            .applyInArrow(score_group, _RESPONSE_SCHEMA)
            .groupBy("block")
            .applyInArrow(_sum_by_document, _DOCUMENT_SUMS_SCHEMA)
        )

        tokens, copies = F.sum("tokens"), F.sum("copies")
        return sums.groupBy("doc_key").agg(
            (tokens / copies).cast("long").alias("tokens"),
            F.when(tokens > copies, F.exp(-F.sum("log_probability") / tokens)).alias(
                "perplexity"
            ),
            (F.sum("kinds") / tokens).alias("variety"),
        )


class _Lexicon(NamedTuple):
    """Lookup tables for unigram scoring: log probabilities by symbol, shape and byte pair.

    A shape's probability is its relative frequency among distinct words. One pseudocount is reserved
    for unseen shapes, whose log probability is stored last. Byte pairs use add-one smoothing.
    """

    words: pd.Index
    unigrams: np.ndarray
    shapes: pd.Index
    shape_weights: np.ndarray
    spelling_weights: np.ndarray

    @classmethod
    def of(
        cls,
        words: pd.Index,
        smoothing: Smoothing,
        shapes: pd.Series,
        spelling: np.ndarray,
    ) -> "_Lexicon":
        unigrams = _quantize_weights(np.log(smoothing.singles))
        unigrams[START] = 0
        shape_log_probs = np.log(np.append(shapes.to_numpy(), 1) / (len(words) + 1))
        pair_counts = spelling.reshape(256, 256) + 1
        pair_log_probs = np.log(
            pair_counts / pair_counts.sum(axis=1, keepdims=True)
        ).ravel()
        return cls(
            words,
            unigrams,
            shapes.index,
            _quantize_weights(shape_log_probs),
            _quantize_weights(pair_log_probs),
        )


def encode_words(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's symbol (``UNKNOWN`` if out of vocabulary) and each text's word count."""
    words, _, lengths = _words_and_shapes(texts)
    return _lookup_symbols(words, vocabulary), lengths


def _bits(words: int) -> int:
    """Return the bit width needed to store any symbol in a vocabulary of the given size."""
    return (UNKNOWN + words).bit_length()


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    """Deduplicate texts, shuffling the full text only for rows that have duplicates."""
    keyed_df = df.select("text", F.xxhash64("text").alias("text_key"))
    duplicate_keys = broadcast_if_small(
        keyed_df.groupBy("text_key").count().where("count > 1").drop("count")
    )
    unique_df, duplicates_df = (
        keyed_df.join(duplicate_keys, "text_key", how) for how in ("anti", "semi")
    )
    return limit_arrow_batch_size(
        repartition_if_small(
            materialize(unique_df.union(duplicates_df.distinct())[["text"]])
        )
    )


def _lookup_symbols(words: np.ndarray, vocabulary: pd.Index) -> np.ndarray:
    return (vocabulary.get_indexer(words) + UNKNOWN + 1).astype(np.uint32)


def _words_and_shapes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, word shape hashes and the word count of each text.

    A shape collapses each run of digits, uppercase letters, or lowercase and non-ASCII letters into
    a single character.
    """
    data, offsets = concat_text_bytes(texts)
    words, starts = hash_words(data)

    class_table = np.arange(256, dtype=np.uint8)
    for first, last, char_class in (b"099", b"AZA", b"aza", b"\x80\xffa"):
        class_table[first : last + 1] = char_class
    classes = np.frombuffer(data.tobytes().translate(class_table.tobytes()), np.uint8)
    in_run = (classes == ord("a")) | (classes == ord("A")) | (classes == ord("9"))
    shapes, _ = hash_words(classes[~in_run | (classes != np.roll(classes, 1))])
    return (
        words.view(np.int64),
        ~shapes.view(np.int64),
        np.diff(np.searchsorted(starts, offsets)),
    )


def _byte_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the adjacent byte pairs of all space-padded words and each word's start offset."""
    data, _ = concat_text_bytes(texts)
    data = np.where((data >= 0x09) & (data <= 0x0D), 0x20, data).astype(np.uint16)
    pairs = np.roll(data, 1) << 8 | data
    pairs = pairs[pairs != 0x2020]
    return pairs, np.flatnonzero(pairs >> 8 == 0x20)


def _count_byte_pairs(texts: DataFrame) -> np.ndarray:
    """Count the occurrences of each byte pair across all words."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            counts = np.bincount(_byte_pairs(block["text"])[0])
            yield pa.record_batch(
                {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    counts_df = (
        texts.mapInArrow(count_per_block, "pair long, count long")
        .groupBy("pair")
        .sum("count")
    )
    pairs, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    return np.bincount(pairs, counts, _BYTE_PAIRS)


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-16 so that sums are exact, as with the n-gram weights."""
    return np.rint(weights * 2**16) / 2**16


def _build_vocabulary(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, pd.Series]:
    """Return the word hashes, their frequencies and the number of distinct words per shape.

    Words are sorted by descending frequency because small symbols compress best.
    """

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words, shapes, _ = _words_and_shapes(block["text"])
            words, indices, counts = np.unique(
                words, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {"word": words, "shape": shapes[indices], "count": counts}
            )

    counts_df = (
        texts.mapInArrow(count_per_block, "word long, shape long, count long")
        .groupBy("word")
        .agg(F.min("shape").alias("shape"), F.sum("count").alias("count"))
    )
    word_counts = (
        settle(counts_df)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    shapes = word_counts["shape"].to_pandas().value_counts()
    return word_counts["word"].to_numpy(), word_counts["count"].to_numpy(), shapes


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(n, 1).to_pylist()[0] for batch in batches for n in range(len(batch))
    )


def _count_block_trigrams(
    batches: Iterator[pa.RecordBatch], words: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial trigram counts, with one row per block and shard."""
    for block in iter_text_blocks(batches, _REQUEST_BLOCK_BYTES):
        encoded = [
            encode_words(chunk["text"], words.value)
            for chunk in iter_text_blocks([block])
        ]
        symbols, lengths = map(np.concatenate, zip(*encoded, strict=True))
        group_ids = np.zeros(len(lengths), np.uint8)
        shard_counts = _trigram_counts(
            symbols, lengths, group_ids, _bits(len(words.value)), shards
        )
        rows = [
            {"shard": shard, **trigrams.packed()}
            for shard, (trigrams, _) in enumerate(shard_counts)
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _merge_shard_counts(runs: pa.Table) -> pa.Table:
    """Merge a shard's partial counts into one row, sorted and compressed once for all replicas."""
    rows = runs.to_pylist()
    return pa.Table.from_pylist([rows[0] | merge_counts(rows).packed()])


def _estimate_smoothing(counts: DataFrame, words: int) -> Smoothing:
    """Estimate smoothing parameters from all shards' continuation counts and counts of counts."""
    num_symbols = UNKNOWN + 1 + words
    bits = _bits(words)
    size = num_symbols + 2 * (COUNT_CAP + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for shard_counts in map(Counted.unpacked, _rows(batches)):
            pairs, bigram_counts = shard_counts.bigrams()
            continuation_counts = np.bincount(
                low_bits(pairs, bits), minlength=num_symbols
            )
            totals += np.concatenate(
                [
                    continuation_counts,
                    *map(counts_of_counts, (bigram_counts, shard_counts.counts)),
                ]
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    totals_df = (
        counts.mapInArrow(aggregate_partition, "place long, count long")
        .groupBy("place")
        .sum("count")
    )
    indices, sums = (column.to_numpy() for column in totals_df.toArrow().columns)
    totals = np.bincount(indices, sums, size).astype(np.int64)
    continuation_counts, bigrams, trigrams = np.split(
        totals, [num_symbols, num_symbols + COUNT_CAP + 1]
    )
    discounted_probs, backoff = shares(
        continuation_counts,
        np.zeros(num_symbols, int),
        discounts(counts_of_counts(continuation_counts)),
    )
    return Smoothing(
        discounted_probs[:-1] + backoff[0] / (words + 2),
        discounts(bigrams),
        discounts(trigrams),
    )


def _build_requests(
    batches: Iterator[pa.RecordBatch],
    words: Broadcast,
    weights: Broadcast,
    lanes: list[int],
) -> Iterator[pa.RecordBatch]:
    """Yield one scoring request per block and shard, containing per-document trigram counts.

    The block ID is a hash of the block's document keys. Only one request per block includes those
    keys and the partial sums that need no shard lookup.
    """
    lexicon = _Lexicon.of(words.value, *weights.value)
    for block in iter_text_blocks(batches, _REQUEST_BLOCK_BYTES):
        scored = [
            _score_words(chunk["text"], lexicon) for chunk in iter_text_blocks([block])
        ]
        symbols, lengths, sums = map(np.concatenate, zip(*scored, strict=True))
        keys = block["doc_key"].to_numpy()
        doc_indices = np.arange(len(lengths), dtype=np.uint16)
        block_id = int.from_bytes(
            blake2b(keys.tobytes(), digest_size=8).digest(), signed=True
        )
        shard_counts = _trigram_counts(
            symbols, lengths, doc_indices, _bits(len(lexicon.words)), len(lanes)
        )
        rows = [
            {"shard": shard, **trigrams.packed(), "docs": compress_array(docs)}
            | {
                "lane": block_id % lanes[shard],
                "block": block_id,
                "doc_keys": None,
                "sums": None,
            }
            for shard, (trigrams, docs) in enumerate(shard_counts)
        ]
        rows[block_id % len(rows)] |= {
            "doc_keys": compress_array(keys),
            "sums": compress_array(sums.flatten()),
        }
        yield pa.RecordBatch.from_pylist(rows)


def _score_words(
    texts: pa.Array, lexicon: _Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return symbols, word counts and per-text sums, excluding bigram and trigram scores."""
    words, shapes, lengths = _words_and_shapes(texts)
    symbols = _lookup_symbols(words, lexicon.words)
    doc_indices = np.arange(len(texts))
    is_oov = symbols == UNKNOWN
    shape_log_probs = lexicon.shape_weights[lexicon.shapes.get_indexer(shapes[is_oov])]
    pairs, starts = _byte_pairs(texts)
    spelling_log_probs = np.add.reduceat(lexicon.spelling_weights[pairs], starts)
    oov_penalties = (
        shape_log_probs
        + _quantize_weights(spelling_log_probs / np.diff(starts, append=len(pairs)))[
            is_oov
        ]
    )

    token_to_doc = np.repeat(doc_indices, lengths + 2)
    unigram_log_probs = lexicon.unigrams[ngram_columns(symbols, lengths, ORDER)[-1]]
    doc_penalties = np.bincount(
        np.repeat(doc_indices, lengths)[is_oov], oov_penalties, len(texts)
    )
    log_probability = np.bincount(token_to_doc, unigram_log_probs) + doc_penalties

    # OOV words share one symbol, so use word hashes to count distinct trigrams.
    trigram_hashes = token_to_doc.astype(np.uint64)
    for column in ngram_columns(words.view(np.uint64), lengths, ORDER):
        trigram_hashes = mix64(trigram_hashes) + column
    distinct_counts = (
        np.bincount(
            token_to_doc[~pd.Index(trigram_hashes).duplicated()], minlength=len(texts)
        )
        - 1
    )
    sums = np.column_stack(
        [log_probability, lengths + 1, distinct_counts, np.ones(len(texts))]
    )
    return symbols, lengths, sums


def _trigram_counts(
    symbols: np.ndarray,
    lengths: np.ndarray,
    group_ids: np.ndarray,
    bits: int,
    shards: int,
) -> Iterator[tuple[Counted, np.ndarray]]:
    """Yield each shard's trigram counts per group of texts, along with the group IDs.

    The model has no n-grams containing an OOV word, so the word after one needs no lookup.
    """
    firsts, middles, lasts = ngram_columns(symbols, lengths, ORDER)
    is_valid = (middles != UNKNOWN) & (lasts != START)
    local_indices, shard_ids = np.divmod(middles[is_valid], np.uint32(shards))
    pairs, firsts = pack_bits(local_indices, lasts[is_valid], bits), firsts[is_valid]
    shard_ids, group_ids = (
        shard_ids.astype(np.min_scalar_type(shards)),
        np.repeat(group_ids, lengths + 2)[is_valid],
    )

    order = np.lexsort((firsts, pairs, shard_ids))
    columns = [column[order] for column in (shard_ids, pairs, firsts, group_ids)]
    starts = run_starts(*columns)
    counts = np.diff(starts, append=len(order))
    shard_ids, pairs, firsts, group_ids = (column[starts] for column in columns)
    for start, end in pairwise(shard_ids.searchsorted(np.arange(shards + 1))):
        yield Counted(
            pairs[start:end], firsts[start:end], counts[start:end]
        ), group_ids[start:end]


def _score_requests(
    request_table: pa.Table, shard_table: pa.Table, smoothing: Smoothing, bits: int
) -> pa.Table:
    """Compute the shard's contribution to each document's log probability, for every request."""
    gains = [compress_array(np.empty(0))] * request_table.num_rows
    for row in shard_table.to_pylist():
        shard = Shard(Counted.unpacked(row), smoothing, bits)
        for i, request in enumerate(_rows(request_table.to_batches())):
            trigrams = Counted.unpacked(request)
            doc_indices = decompress_array(request["docs"], np.uint16)
            doc_gains = np.bincount(
                doc_indices, _quantize_weights(shard.gains(trigrams)) * trigrams.counts
            )
            gains[i] = compress_array(doc_gains)
    passthrough = request_table.select(["block", "doc_keys", "sums"])
    return passthrough.append_column("gains", pa.array(gains, pa.binary()))


def _sum_by_document(answers: pa.Table) -> pa.Table:
    """Aggregate a block's responses into one row per document.

    Identical blocks are summed in the same way as other duplicate documents.
    """
    metadata_rows = answers.drop_null().to_pylist()
    sums = (
        sum(decompress_array(row["sums"], np.float64) for row in metadata_rows)
        .reshape(-1, 4)
        .T.copy()
    )
    for compressed in answers["gains"].to_pylist():
        gains = decompress_array(compressed, np.float64)
        sums[0, : len(gains)] += gains
    names = ["doc_key", "log_probability", "tokens", "kinds", "copies"]
    return pa.table(
        [decompress_array(metadata_rows[0]["doc_keys"], np.int64), *sums], names
    )


def _with_thresholds(
    scored_df: DataFrame, unseen_df: DataFrame, fences: OutlierFences
) -> DataFrame:
    """Add the ``max_perplexity`` and ``min_variety`` threshold columns.

    Texts are deduplicated first so that one repeated text cannot determine the thresholds.
    """
    texts = (
        unseen_df.select("language", "text_key", "perplexity", "variety")
        .dropna()
        .distinct()
    )
    quartiles = F.percentile_approx("perplexity", [0.25, 0.5, 0.75])
    q1, median, q3 = (quartiles[n] for n in range(3))
    upper_fence = F.greatest(
        q3 * (q3 / q1) ** fences.spread, median * fences.least_ratio
    )
    thresholds = F.struct(
        F.least(upper_fence, median * fences.most_ratio).alias("max_perplexity"),
        (F.percentile_approx("variety", 0.5) * fences.variety_share).alias(
            "min_variety"
        ),
    )
    thresholds_df = texts.rollup("language").agg(
        thresholds.alias("limits"), F.count("*").alias("texts")
    )
    is_global = F.col("language").isNull()
    thresholds_df = broadcast_if_small(
        thresholds_df.where(is_global | (F.col("texts") >= fences.least_documents))
    )

    (global_thresholds,) = thresholds_df.where(is_global).agg(F.first("limits")).first()
    return scored_df.join(thresholds_df, "language", "left").withColumns(
        {
            name: F.ifnull(
                F.col("limits")[name],
                F.lit(global_thresholds and global_thresholds[name]),
            )
            for name in ("max_perplexity", "min_variety")
        }
    )
