"""Word shingle sets and their MinHash sketches, computed per block of texts on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.words import mix64, lengths_to_offsets, concat_text_bytes, hash_words

SKETCH_TOKENS = 128


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct 64-bit hashes of each text's ``width``-word shingles, and per-text offsets.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces one shingle containing all of them, and a text with no words produces none.
    """
    data, byte_offsets = concat_text_bytes(pc.utf8_lower(texts))
    word_hashes, word_starts = hash_words(data)
    word_offsets = np.searchsorted(word_starts, byte_offsets)

    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
    num_windows = len(padded) - width + 1
    hashes = np.zeros(num_windows, np.uint64)
    for i, multiplier in enumerate(_random_odd_numbers(width, seed=0)):
        hashes += padded[i : i + num_windows] * multiplier
    hashes = mix64(hashes)

    word_counts = np.diff(word_offsets)
    starts = word_offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sets = [
        _deduplicate(hashes[start:end]) for start, end in zip(starts, ends, strict=True)
    ]
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def hash_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each shingle set."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    return np.diff(prefix_sums[offsets]).view(np.int64)


def minhash_sketches(
    shingles: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Return a MinHash sketch of ``SKETCH_TOKENS`` values per set, or zeros for an empty set."""
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    tokens = shingles.astype(np.uint32)
    starts = offsets[nonempty_idx]
    sketches = np.zeros((len(offsets) - 1, SKETCH_TOKENS), np.uint32)
    hashes = np.empty_like(tokens)
    for i, multiplier in enumerate(
        _random_odd_numbers(SKETCH_TOKENS, seed).astype(np.uint32)
    ):
        np.multiply(tokens, multiplier, out=hashes)
        sketches[nonempty_idx, i] = np.minimum.reduceat(hashes, starts)
    return sketches


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )


def _random_odd_numbers(count: int, seed: int) -> np.ndarray:
    return (
        mix64(mix64(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed % 2**64))
        | 1
    )
