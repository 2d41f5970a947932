"""Language identification with one Kneser-Ney character model per language.

Texts are lowercased, and each run of characters other than letters and combining marks becomes one
space. The models share a sorted array of n-gram hashes, with one weight column per language. This
lookup table is broadcast after a size check, so scoring a corpus needs no shuffle.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import (
    nest_input_columns,
    evaluate_once,
    repartition_if_small,
    sample_texts,
    unnest_input_columns,
)
from barloom.llm.kneser_ney import FIRST_SYMBOL, NGramSpec, fit_weights
from barloom.llm.words import (
    mix64,
    lengths_to_offsets,
    concat_text_bytes,
    iter_text_blocks,
)
from barloom.session import checkpoint_dataframe

UNDETERMINED = "und"
CHARACTER_NGRAMS = NGramSpec(order=4, bits=15)
# The broadcast weight matrix has one 4-byte cell per language and distinct n-gram.
MAX_MODEL_CELLS = 100_000_000
MAX_LANGUAGES = 1000

_SPACE = FIRST_SYMBOL
_LETTER_SYMBOLS = (1 << CHARACTER_NGRAMS.bits) - _SPACE - 1
_ALPHABET = _LETTER_SYMBOLS + 2
_CALIBRATION_INTERVAL = 5
_SCORING_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with broadcast n-gram arrays and per-language rejection thresholds."""

    languages: tuple[str, ...]
    arrays: Broadcast
    ceilings: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labeled_docs: DataFrame,
        max_documents: int = 1000,
        false_rejection_rate: float = 0.01,
    ) -> "LanguageModel":
        """Train on a hash sample of at most ``max_documents`` distinct, full texts per ``lang``.

        Every fifth text is held out for calibration. A language's rejection threshold is the
        conformal quantile of its held-out cross-entropies, which at most ``false_rejection_rate``
        of new texts in that language exceed. A language with too few texts to calibrate rejects
        nothing. Rows with a null language or no letters are ignored.
        """
        valid_docs = labeled_docs.where(
            F.col("lang").isNotNull() & _has_letter(F.col("text"))
        )
        sample = sample_texts(valid_docs, "lang", max_documents)
        lang_rows = sample.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        languages = tuple(sorted(row.lang for row in lang_rows))

        lang_index = (
            F.array_position(_array_literal(languages, "string"), F.col("lang")).cast(
                "int"
            )
            - 1
        )
        sample = sample.withColumn("model", lang_index)
        is_holdout = F.col("rank") % _CALIBRATION_INTERVAL == 0
        weights = fit_weights(
            sample.where(~is_holdout), encode_letters, CHARACTER_NGRAMS, _ALPHABET
        )
        arrays = _build_weight_lookup(checkpoint_dataframe(weights), len(languages))
        model = cls(
            languages, labeled_docs.sparkSession.sparkContext.broadcast(arrays), ()
        )

        label_entropy = F.get(model._measure(F.col("text"))["entropies"], "model")
        holdout = sample.where(is_holdout).select(
            "model", label_entropy.alias("entropy")
        )
        entropies = dict(
            holdout.groupBy("model").agg(F.collect_list("entropy")).collect()
        )
        thresholds = []
        for lang_index in range(len(languages)):
            ranked = [*sorted(entropies.get(lang_index, [])), math.inf]
            thresholds.append(
                ranked[math.ceil(len(ranked) * (1 - false_rejection_rate)) - 1]
            )
        return replace(model, ceilings=tuple(thresholds))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, using only ``text``.

        Predicts the language with the lowest cross-entropy (nats per character) over the full text,
        breaking ties by language order. ``score`` is its softmax probability, from 0 to 1, with the
        square root of the text length as the inverse temperature. ``rejected`` means that even the
        best match exceeds its threshold, so the text is probably not in any trained language.

        Null texts and texts with no letters are labeled 'und', scored 0 and rejected, as is every
        text if the model is empty. Duplicate rows are preserved, and empty input gives empty
        output. Other columns pass through, except that results replace columns of the same name.
        """
        text = F.col("text")
        scored = nest_input_columns(
            repartition_if_small(docs),
            known=_has_letter(text),
            measured=self._measure(text),
        )
        entropies = F.when(F.col("known"), F.col("measured.entropies"))
        min_entropy = F.array_min(entropies)
        inv_temperature = F.sqrt("measured.length")
        lang_index = F.array_position(entropies, min_entropy).cast("int") - 1

        def compute_softmax_score(minimum: Column) -> Column:
            odds = F.transform(
                entropies, lambda entropy: F.exp((minimum - entropy) * inv_temperature)
            )
            return F.try_divide(
                F.lit(1.0), F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
            )

        language = F.get(_array_literal(self.languages, "string"), lang_index)
        threshold = F.get(_array_literal(self.ceilings, "double"), lang_index)
        return unnest_input_columns(
            scored,
            lang_pred=F.ifnull(language, F.lit(UNDETERMINED)),
            score=F.zeroifnull(evaluate_once(min_entropy, compute_softmax_score)),
            cross_entropy=min_entropy,
            rejected=F.ifnull(min_entropy > threshold, F.lit(True)),
        )

    def _measure(self, text: Column) -> Column:
        """Return the number of predicted characters and their mean cross-entropy per language."""
        arrays = self.arrays
        num_languages = len(self.languages)

        @F.arrow_udf("length long, entropies array<double>")
        def score_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = (pa.record_batch({"text": column}) for column in columns)
            for block in iter_text_blocks(batches, _SCORING_BLOCK_BYTES):
                lengths, entropies = _cross_entropies(block["text"], *arrays.value)
                offsets = np.arange(len(block) + 1, dtype=np.int32) * num_languages
                entropy_lists = pa.ListArray.from_arrays(offsets, entropies.ravel())
                yield pa.StructArray.from_arrays(
                    [lengths, entropy_lists], ["length", "entropies"]
                )

        return score_texts(text)


def encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode letters with a space after each word, returning the symbols and per-text counts."""
    data, _ = concat_text_bytes(texts)
    code_points = np.frombuffer(
        str(data, "utf-8", "replace").encode("utf-32-le"), np.uint32
    )
    starts = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy() + 1)[:-1]

    symbol_table = np.full(max(code_points.max(), 0x7F) + 1, _SPACE, np.uint16)
    for code_point in [
        *range(0x80),
        *pd.unique(code_points[code_points > 0x7F]).tolist(),
    ]:
        if unicodedata.category(chr(code_point))[0] in "LM":
            symbol_table[code_point] = (
                _SPACE + 1 + ord(chr(code_point).lower()[0]) % _LETTER_SYMBOLS
            )
    symbols = symbol_table.take(code_points)
    is_letter = symbols != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    return symbols[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)


def _cross_entropies(
    texts: pa.Array, hashes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lengths and cross-entropies, looking up each distinct n-gram once by binary search."""
    ngrams, offsets = CHARACTER_NGRAMS.of(*encode_letters(texts))
    codes, distinct = pd.factorize(ngrams, size_hint=1 << 16)
    ngram_weights = np.zeros((len(distinct), weights.shape[1]))
    for order in range(1, CHARACTER_NGRAMS.order + 1):
        query_hashes = mix64((distinct & CHARACTER_NGRAMS.mask(order)).view(np.uint64))
        indices = np.searchsorted(hashes, query_hashes, side="right") - 1
        ngram_weights += weights[indices] * (hashes[indices] == query_hashes)[:, None]

    totals = np.empty((len(texts), weights.shape[1]))
    for lang_index, lang_weights in enumerate(ngram_weights.T):
        totals[:, lang_index] = np.add.reduceat(
            np.ascontiguousarray(lang_weights).take(codes), offsets[:-1]
        )
    lengths = np.diff(offsets) - 1
    return lengths, -totals / lengths[:, None] - weights[0]


def _build_weight_lookup(
    weights: DataFrame, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes, starting with 0 for the empty n-gram, and their per-language weights."""
    num_cells = weights.select("gram").distinct().count() * num_languages
    if num_cells > MAX_MODEL_CELLS:
        raise ValueError(
            f"the models have {num_cells} cells; learn from fewer documents per language"
        )
    table = weights.toArrow()
    row_hashes = mix64(table["gram"].to_numpy().view(np.uint64))
    hashes = np.union1d(row_hashes, np.zeros(1, np.uint64))
    matrix = np.zeros((len(hashes), num_languages), np.float32)
    matrix[np.searchsorted(hashes, row_hashes), table["model"].to_numpy()] = table[
        "weight"
    ].to_numpy()
    return hashes, matrix


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _array_literal(values: tuple, element_type: str) -> Column:
    return F.lit(list(values)).cast(f"array<{element_type}>")
