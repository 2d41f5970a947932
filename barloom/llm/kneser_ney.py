"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), estimated on Spark.

Each n-gram is bit-packed into a long, with its last symbol in the lowest bits. No symbol is 0, so
n-grams of different orders never collide, and 0 represents the empty n-gram.

A model is a table of additive weights. An n-gram's weight is its contribution to the log
probability of its last symbol, plus its log back-off weight as the context of the next symbol. The
log probability of a text is therefore the sum of the weights of its n-grams of all orders, with
unseen n-grams contributing 0, and can be aggregated across any number of shards in any order.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.words import lengths_to_offsets, span_indices, iter_text_blocks
from barloom.session import checkpoint_dataframe

START, END, FIRST_SYMBOL = 1, 2, 3

# Maps a text column to its concatenated symbols and the symbol count of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class NGramSpec(NamedTuple):
    """N-gram encoding parameters: the model order and the number of bits per symbol."""

    order: int
    bits: int

    sql_type, empty = "long", 0

    def mask(self, order: int) -> int:
        """Return the bitmask for the last ``order`` symbols of an n-gram."""
        return (1 << order * self.bits) - 1

    def context(self) -> Column:
        """Return ``gram`` without its last symbol."""
        return F.shiftright("gram", self.bits)

    def suffix(self, order: int) -> Column:
        """Return the last ``order`` symbols of ``gram``."""
        return F.col("gram").bitwiseAND(self.mask(order))

    def of(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed n-grams of encoded texts and the offsets that delimit each text.

        Each text yields one all-``START`` n-gram, one n-gram per symbol, and one for ``END``.
        """
        padded, cross_boundary_indices = _pad_sequences(symbols, lengths, self.order)
        count = len(padded) - self.order + 1
        ngrams = padded[:count].astype(np.int64)
        for i in range(1, self.order):
            ngrams <<= self.bits
            ngrams |= padded[i : i + count]
        return np.delete(ngrams, cross_boundary_indices), lengths_to_offsets(
            lengths + 2
        )

    def to_arrow(self, ngrams: np.ndarray) -> pa.Array:
        """Convert the n-grams returned by ``of`` to an Arrow array."""
        return pa.array(ngrams)


def ngram_columns(
    symbols: np.ndarray, lengths: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the ``NGramSpec.of`` n-grams as one array per position, for symbols of any width."""
    padded, cross_boundary_indices = _pad_sequences(symbols, lengths, order)
    count = len(padded) - order + 1
    return [
        np.delete(padded[i : i + count], cross_boundary_indices) for i in range(order)
    ]


def fit_weights(
    texts: DataFrame, encode: Encoder, spec: NGramSpec, vocab_size: int
) -> DataFrame:
    """Estimate the ``weight`` of each ``gram`` per ``model`` from rows of model index and text.

    ``vocab_size`` is the number of symbols that can be predicted, including ``END``. The empty
    n-gram's weight applies once per prediction. No window partition or join key has more rows than
    there are symbols.
    """
    counts = _adjusted_counts(_count_ngrams(texts, encode, spec), spec)
    count = F.col("count")
    by_context = Window.partitionBy("model", "context")
    discount = F.get("discounts", F.least(count, F.lit(3)).cast("int") - 1)
    discounted_probs = checkpoint_dataframe(
        counts.join(F.broadcast(_estimate_discounts(counts)), ["model", "order"])
        .withColumns({"discount": discount, "context": spec.context()})
        .select(
            "model",
            "gram",
            "order",
            ((count - F.col("discount")) / F.sum(count).over(by_context)).alias("own"),
            (F.sum("discount").over(by_context) / F.sum(count).over(by_context)).alias(
                "backoff"
            ),
        )
    )

    context = spec.context()
    log_uniform = F.when(F.col("gram") == spec.empty, -math.log(vocab_size)).otherwise(
        0.0
    )
    contexts = discounted_probs.groupBy("model", context.alias("gram")).agg(
        F.max("backoff").alias("backoff")
    )
    weight_dfs = [
        contexts.select(
            "model", "gram", (F.log("backoff") + log_uniform).alias("weight")
        )
    ]

    backoff_prob = F.col("backoff") * F.col("lower")
    lower_level = None
    for order in range(1, spec.order + 1):
        level = discounted_probs.filter(F.col("order") == order)
        if lower_level is None:
            level = level.withColumn("lower", F.lit(1 / vocab_size))
        else:
            suffix = spec.suffix(order - 1)
            level = level.withColumn("suffix", suffix).join(
                lower_level, ["model", "suffix"]
            )
        probability = (F.col("own") + backoff_prob).alias("lower")
        lower_level = level.select("model", F.col("gram").alias("suffix"), probability)
        log_gain = F.log1p(F.col("own") / backoff_prob)
        weight_dfs.append(level.select("model", "gram", log_gain.alias("weight")))

    *lower_orders, highest_order = weight_dfs
    summed = (
        reduce(DataFrame.union, lower_orders)
        .groupBy("model", "gram")
        .agg(F.sum("weight"))
    )
    # Multiples of the same power of two add exactly, so scores don't depend on summation order.
    quantized = (F.rint(F.col("weight") * 2**16) / 2**16).cast("float")
    return highest_order.union(summed).withColumn("weight", quantized)


def _pad_sequences(
    symbols: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad texts with ``START`` and ``END``; also return the indices of n-grams spanning two texts."""
    starts = lengths_to_offsets(lengths)[:-1]
    separator = [END, *[START] * order]
    padded = np.insert(
        symbols, np.repeat(starts, order + 1), np.tile(separator, len(lengths))
    )
    ends = lengths_to_offsets(lengths + order + 1)[1:-1]
    return np.append(padded[1:], padded[:1]), span_indices(
        ends - order + 1, np.full(len(ends), order - 1)
    )


def _count_ngrams(texts: DataFrame, encode: Encoder, spec: NGramSpec) -> DataFrame:
    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            for model in block["model"].unique():
                model_texts = block["text"].filter(pc.equal(block["model"], model))
                ngrams, offsets = spec.of(*encode(model_texts))
                distinct, counts = np.unique(
                    np.delete(ngrams, offsets[:-1]), return_counts=True
                )
                models = pa.repeat(model, len(distinct))
                distinct = spec.to_arrow(distinct)
                yield pa.record_batch(
                    {"model": models, "gram": distinct, "count": counts}
                )

    schema = f"model int, gram {spec.sql_type}, count long"
    partial_counts = texts.select("model", "text").mapInArrow(count_per_block, schema)
    return checkpoint_dataframe(
        partial_counts.groupBy("model", "gram").agg(F.sum("count").alias("count"))
    )


def _adjusted_counts(counts: DataFrame, spec: NGramSpec) -> DataFrame:
    """Add continuation counts (distinct preceding symbols) for every order below the highest."""
    levels = [counts.withColumn("order", F.lit(spec.order))]
    for order in range(spec.order - 1, 0, -1):
        suffix = spec.suffix(order).alias("gram")
        levels.append(
            levels[-1]
            .groupBy("model", suffix)
            .count()
            .withColumn("order", F.lit(order))
        )
    return reduce(DataFrame.union, levels)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of one, two, and three or more, per model and order.

    Falls back to half the count when sparse data leaves an estimate undefined or out of range.
    """
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in range(1, 5)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * ratio * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return F.when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    discounts = F.array(*map(estimate_discount, (1, 2, 3)))
    return counts.groupBy("model", "order").agg(discounts.alias("discounts"))
