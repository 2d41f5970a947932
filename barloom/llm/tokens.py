"""Tokenize documents and split them into pieces that fit in one training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barloom.llm.frames import limit_arrow_batch_size, repartition_if_small
from barloom.llm.words import (
    lengths_to_offsets,
    pack_arrays,
    span_indices,
    iter_text_blocks,
    unpack_arrays,
)

TOKEN = np.dtype("<u4")

_MAX_CACHED_WORDS = 1_000_000
_MAX_CHUNKS = 64
_WORDS_PER_CALL = 2000
_BLOCK_BYTES = 4 << 20
# A tokenizer is treated as whitespace-insensitive if it encodes this the same whole and per word.
_PROBE_TEXT = "It's  one of\tthe 12 3 (odd) ;\n\n? cafés \u0301in\r\nNew York . "


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of up to ``capacity`` ids.

    Each piece has ``doc_id``, a 0-based ``piece`` index, its ``start`` offset in the document, its
    ``length``, and its ``ids`` as little-endian uint32 values. Null and empty texts produce one
    piece containing only ``eos_id``. Null document ids pass through, duplicate rows produce
    duplicate pieces, empty input gives empty output, and other columns are ignored. The tokenizer
    file is read on the driver and broadcast to the executors.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = _CachingEncoder(
                tokenizer_bc.value["definition"]
            )
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            ids, offsets = tokenizer_bc.value["encoder"].encode(
                block["text"].fill_null("")
            )
            doc_lengths = np.diff(offsets) + 1
            counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(block)), counts)
            piece_idx = span_indices(0 * counts, counts)
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": pack_arrays(
                        np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return limit_arrow_batch_size(repartition_if_small(texts)).mapInArrow(
        tokenize_partition, schema
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, *per_word_ids = self._ids(
            [_PROBE_TEXT, *_PROBE_TEXT.split()]
        ).to_pylist()
        self._by_word = b"".join(per_word_ids) == full_text_ids
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": self._ids([])}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and per-text offsets."""
        if not self._by_word:
            return unpack_arrays(self._ids(texts.to_pylist()), TOKEN)

        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids, offsets = unpack_arrays(
            self._recall(words.dictionary).take(words.indices), TOKEN
        )
        return ids, offsets[word_lists.offsets.to_numpy()]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words, encoding misses and caching them if space allows."""
        indices = pc.index_in(self._known["word"], words)
        hits = indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        new_entries = pa.table(
            {
                "word": words.take(misses),
                "ids": self._ids(words.take(misses).to_pylist()),
            }
        )
        entries = pa.concat_tables(
            [self._known.filter(indices.is_valid()), new_entries]
        )
        if len(self._known) < _MAX_CACHED_WORDS:
            self._known = pa.concat_tables([self._known, new_entries])
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        return (
            entries["ids"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([hits, misses])))
        )

    def _ids(self, texts: list[str]) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = (
            enc for batch in batched(texts, _WORDS_PER_CALL) for enc in encode(batch)
        )
        return pa.array(
            [np.array(enc.ids, TOKEN).tobytes() for enc in encodings], pa.binary()
        )
