"""Executor-side helpers for processing Arrow text batches as NumPy arrays in bounded blocks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_MAX_BLOCK_ROWS = 1 << 15
# An odd multiplier for polynomial hashes, and the two multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``block_bytes`` of ``text``, not counting their last row.

    Unused memory is released to the OS after each batch. Otherwise the Arrow and NumPy allocators
    would each retain their peak allocation in workers that are reused across stages.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        sizes = np.maximum(sizes, block_bytes // _MAX_BLOCK_ROWS)
        block_ids = (np.cumsum(sizes) - sizes) // block_bytes
        _, starts, counts = np.unique(block_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, with a space after each text, and per-text offsets."""
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    return unpack_arrays(delimited, np.uint8)


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split bytes on ASCII whitespace and return each word's 64-bit hash and start offset."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(data)))
    sums = np.add.reduceat(powers * (data * in_word), starts)
    # Scale every word's sum to the same power so that its hash is independent of its position.
    scaled = (
        sums * powers[::-1][starts] * np.uint64(pow(_HASH_BASE, -len(data), 1 << 64))
    )
    return mix64(scaled + (ends - starts).astype(np.uint64)), starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive span lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the spans with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows hold the raw values between consecutive offsets."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def unpack_arrays(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(column) + 1, column.offset * 4)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize
