"""Executor-side operations on one shard of a Kneser-Ney trigram model.

Trigram counts are sharded by middle word. A trigram's context, its bigram and that bigram's context
all contain the middle word, so discounted probabilities and backoff weights can be computed within
a shard. Only the discounts and unigram probabilities require aggregation across shards.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard

# Counts at or above this cap do not affect the discount estimates.
COUNT_CAP = 5

_NO_KEY = np.uint64(2**64 - 1)


class Smoothing(NamedTuple):
    """Global smoothing parameters: unigram probabilities, and bigram and trigram discounts."""

    singles: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray


class Counted(NamedTuple):
    """Trigram counts, sorted by ``pairs`` and then by first word.

    A pair packs the middle word's shard-local index (high bits) with the last word (low bits).
    """

    pairs: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpacked(cls, row: dict) -> "Counted":
        """Deserialize a row produced by ``packed``."""
        pairs = np.cumsum(decompress_array(row["steps"], np.uint64))
        return cls(
            pairs,
            decompress_array(row["firsts"], np.uint32),
            decompress_array(row["counts"], np.int64),
        )

    def packed(self) -> dict[str, bytes]:
        """Serialize to compressed ``steps`` (delta-encoded pairs), ``firsts`` and ``counts``."""
        deltas = np.diff(self.pairs, prepend=np.uint64(0))
        fields = {"steps": deltas, "firsts": self.firsts, "counts": self.counts}
        return {name: compress_array(values) for name, values in fields.items()}

    def bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct pairs and their continuation counts (distinct first words)."""
        starts = run_starts(self.pairs)
        return self.pairs[starts], np.diff(starts, append=len(self.pairs))


class Shard:
    """Lookup tables of discounted n-gram probabilities and context backoff weights for a shard.

    Each table ends with a sentinel entry for unseen n-grams or contexts.
    """

    def __init__(self, trigrams: Counted, smoothing: Smoothing, bits: int):
        self._singles = smoothing.singles
        self._bits = bits
        pairs, continuation_counts = trigrams.bigrams()
        middle_ids = (pairs >> bits).astype(np.intp)
        self._bigrams = np.append(pairs, _NO_KEY)
        self._bigram_shares = shares(
            continuation_counts, middle_ids, smoothing.bigram_discounts
        )

        context_ids, contexts = pd.factorize(
            pack_bits(trigrams.pairs >> bits, trigrams.firsts)
        )
        self._contexts = pd.Index(contexts)
        keys = pack_bits(
            np.repeat(np.arange(len(pairs)), continuation_counts), trigrams.firsts
        )
        self._trigrams = np.append(keys, _NO_KEY)
        self._trigram_shares = shares(
            trigrams.counts, context_ids, smoothing.trigram_discounts
        )

    def gains(self, queries: Counted) -> np.ndarray:
        """Return log(P(word | context) / P(word)) for the last word of each trigram."""
        middle_ids = queries.pairs >> self._bits
        unigram_probs = self._singles[low_bits(queries.pairs, self._bits)]
        bigram_idx = _place(self._bigrams, queries.pairs)
        probs, backoff = self._bigram_shares
        ratio = probs[bigram_idx] / unigram_probs + backoff.take(
            middle_ids.astype(np.intp), mode="clip"
        )

        trigram_idx = np.full(len(bigram_idx), -1)
        found = bigram_idx >= 0
        trigram_idx[found] = _place(
            self._trigrams, pack_bits(bigram_idx[found], queries.firsts[found])
        )
        context_idx = self._contexts.get_indexer(pack_bits(middle_ids, queries.firsts))
        probs, backoff = self._trigram_shares
        return np.log(probs[trigram_idx] / unigram_probs + backoff[context_idx] * ratio)


def discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Estimate modified Kneser-Ney discounts for counts 0, 1, 2 and 3+ from counts of counts.

    If sparse data leaves an estimate undefined or out of range, fall back to half the count.
    """
    k = np.arange(1, COUNT_CAP - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        estimate = k - (k + 1) * ratio * count_freqs[k + 1] / count_freqs[k]
    return np.append(0.0, np.where((estimate > 0) & (estimate < k), estimate, k / 2))


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams with each count, clipping counts to ``COUNT_CAP``."""
    return np.bincount(np.minimum(counts, COUNT_CAP), minlength=COUNT_CAP + 1)


def shares(
    counts: np.ndarray, contexts: np.ndarray, discount_by_count: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's discounted probability and each context's backoff weight.

    Both arrays end with a sentinel entry for unseen n-grams or contexts.
    """
    discount = discount_by_count.take(counts, mode="clip")
    totals = np.bincount(contexts, counts)
    backoff = np.where(
        totals > 0, np.bincount(contexts, discount) / np.maximum(totals, 1), 1.0
    )
    probs = (counts - discount) / np.maximum(totals, 1)[contexts]
    return np.append(probs, 0.0), np.append(backoff, 1.0)


def merge_counts(rows: list[dict]) -> Counted:
    """Deserialize one shard's partial counts and sum them by trigram."""
    pairs, first_ids, counts = map(
        np.concatenate, zip(*map(Counted.unpacked, rows), strict=True)
    )
    order = np.lexsort((first_ids, pairs))
    pairs, first_ids = pairs[order], first_ids[order]
    starts = run_starts(pairs, first_ids)
    return Counted(
        pairs[starts], first_ids[starts], np.add.reduceat(counts[order], starts)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in the sorted columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def pack_bits(high: np.ndarray, low: np.ndarray, bits: int = 32) -> np.ndarray:
    """Pack two integers into one uint64, with ``low`` in the lowest ``bits`` bits."""
    return high.astype(np.uint64) << bits | low


def low_bits(packed: np.ndarray, bits: int) -> np.ndarray:
    """Extract the lowest ``bits`` bits of each packed value."""
    return (packed & np.uint64((1 << bits) - 1)).astype(np.intp)


def compress_array(values: np.ndarray) -> bytes:
    """Compress with Zstandard by byte plane, as bytes of equal significance tend to be similar."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def decompress_array(data: bytes, dtype: type) -> np.ndarray:
    """Restore an array compressed by ``compress_array``."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def _place(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(sorted_keys, lookup_keys)
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)
