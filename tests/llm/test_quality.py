"""Test the quality classifier against the reference model and on held-out documents."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import fmean
from unittest import mock

import pandas as pd
import pyarrow as pa
import pytest

from barloom.llm.quality import QualityModel, TrainingSample, encode_words
from barloom.session import settle
from tests.builders import collect_sorted
from tests.llm.builders import (
    make_corpus,
    doc,
    edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.kneser_ney_by_definition import ReferenceModel

TRUSTED_TEXTS = [
    generate_text(300, seed, lang) for seed in range(100, 115) for lang in ("aa", "bb")
]
CLEAN_DOCS = [
    doc(n, generate_text(20 + 3 * n, n, lang), lang)
    for n, lang in enumerate(["aa", "bb"] * 25)
]
# Synthetic, deliberately corrupted texts.
LOW_QUALITY_DOCS = [
    doc(900, " ".join(f"{word}###" for word in generate_text(100, 1).split())),
    doc(901, generate_text(100, 2).upper().replace(" ", "!! ")),
    doc(902, generate_text(100, 3).replace(" ", " | ")),
    doc(903, "ka " * 200),
]
ROWS = CLEAN_DOCS + LOW_QUALITY_DOCS + edge_case_docs()


@pytest.fixture(scope="module")
def model(spark):
    return QualityModel.fit(
        make_corpus(
            spark,
            [doc(0, text) for text in [*TRUSTED_TEXTS, TRUSTED_TEXTS[0], None, ""]],
        )
    )


@pytest.fixture(scope="module")
def verdicts(spark, model):
    return model.judge(
        with_conflicting_columns(make_corpus(spark, ROWS), "keep", "tokens")
    ).collect()


def shape(word):
    for pattern, replacement in (
        (r"[a-z\x80-\U0010ffff]+", "a"),
        ("[A-Z]+", "A"),
        ("[0-9]+", "9"),
    ):
        word = re.sub(pattern, replacement, word)
    return word


def byte_bigrams(word):
    return pairwise(f" {word} ".encode())


def build_reference_scorer(trusted_texts):
    """Return a scorer that computes perplexity and distinct trigram ratio from unhashed words."""
    vocabulary = dict.fromkeys(word for text in trusted_texts for word in text.split())
    word_ids = {word: n for n, word in enumerate(vocabulary, 4)}
    shape_counts = Counter(map(shape, vocabulary))

    def encode(text):
        return [word_ids.get(word, 3) for word in text.split()]

    reference = ReferenceModel(list(map(encode, trusted_texts)), 3, len(vocabulary) + 2)
    bigram_counts = Counter(
        bigram
        for text in trusted_texts
        for word in text.split()
        for bigram in byte_bigrams(word)
    )
    context_counts = Counter(first for first, _ in bigram_counts.elements())

    def compute_oov_penalty(word):
        log_probs = [
            math.log((bigram_counts[a, b] + 1) / (context_counts[a] + 256))
            for a, b in byte_bigrams(word)
        ]
        return -math.log(
            shape_counts.get(shape(word), 1) / (len(vocabulary) + 1)
        ) - fmean(log_probs)

    def score_text(text):
        words = text.split()
        num_tokens = len(words) + 1
        padded = [0, 0, *words, 1]
        oov_penalty = sum(
            compute_oov_penalty(word) for word in words if word not in vocabulary
        )
        cross_entropy = reference.cross_entropy(encode(text)) + oov_penalty / num_tokens
        return (
            math.exp(cross_entropy),
            len({tuple(padded[n : n + 3]) for n in range(num_tokens)}) / num_tokens,
        )

    return score_text


def corrupt_half_of_words(text, seed):
    # Simulate corruption by replacing every other word with random consonants.
    rng, words = random.Random(seed), text.split()
    words[::2] = [
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=len(word))) for word in words[::2]
    ]
    return " ".join(words)


def test_perplexity_matches_reference(model, verdicts):
    def encode(text):
        return encode_words(pa.array([text]), pd.Index(model.vocabulary))[0]

    reference = ReferenceModel(
        list(map(encode, TRUSTED_TEXTS)), 3, len(model.vocabulary) + 2
    )
    context = tuple(encode(TRUSTED_TEXTS[0])[:2].tolist())
    total_probability = sum(
        reference.probability((*context, n + 2)) for n in range(reference.alphabet)
    )
    assert total_probability == pytest.approx(1)

    by_id = {row.doc_id: row for row in verdicts}
    score_text = build_reference_scorer(TRUSTED_TEXTS)
    for doc_id, text, *_ in CLEAN_DOCS[:6] + LOW_QUALITY_DOCS:
        (perplexity, distinct_ratio), actual = score_text(text), by_id[doc_id]
        assert actual.perplexity == pytest.approx(perplexity, rel=1e-4)
        assert actual.tokens == len(text.split()) + 1
        assert actual.variety == distinct_ratio


def test_rejects_half_corrupted_documents(spark, model):
    corrupted_docs = [
        doc(500 + n, corrupt_half_of_words(generate_text(200, 500 + n), n))
        for n in range(5)
    ]
    filtered = model.filter(make_corpus(spark, CLEAN_DOCS + corrupted_docs))
    assert collect_sorted(filtered, "doc_id") == [
        (doc_id,) for doc_id, *_ in CLEAN_DOCS
    ]


def test_vocabulary_has_no_frequency_or_size_cutoff(spark):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 700))
        for start in range(0, 70_000, 700)
    ]
    fitted = QualityModel.fit(make_corpus(spark, [doc(0, text) for text in texts]))
    assert len(fitted.vocabulary) == 70_000

    test_texts = ["w7 w8 w9 w10", "w69999 w69998 w70000"]
    score_text = build_reference_scorer(texts)
    rows = [doc(n, text) for n, text in enumerate(test_texts + texts)]
    actual = [
        perplexity
        for _, perplexity in collect_sorted(
            fitted.judge(make_corpus(spark, rows)), "doc_id", "perplexity"
        )
    ]
    assert actual[:2] == pytest.approx(
        [score_text(text)[0] for text in test_texts], rel=1e-4
    )
    assert len(set(actual[2:])) == 1 and actual[2] < 2


def test_per_language_thresholds_separate_clean_and_low_quality_documents(verdicts):
    by_id = {row.doc_id: row for row in verdicts}
    assert all(by_id[doc_id].keep for doc_id, *_ in CLEAN_DOCS)
    assert not any(by_id[doc_id].keep for doc_id, *_ in LOW_QUALITY_DOCS)
    assert (
        len({row.max_perplexity for row in verdicts})
        == len({row.lang for row in verdicts})
        == 3
    )


def test_handles_edge_cases(verdicts):
    by_id = {row.doc_id: row for row in verdicts}
    assert len(verdicts) == len(ROWS)
    assert [(by_id[n].perplexity, by_id[n].keep) for n in (1000, 1001, 1002)] == [
        (None, False)
    ] * 3
    assert (by_id[1003].tokens, by_id[1003].keep) == (60_001, True)
    assert (by_id[1006].tokens, by_id[1006].perplexity) == (81, by_id[1007].perplexity)
    assert by_id[None].keep and by_id[1007].keep


def test_filter_is_independent_of_shard_and_group_counts(spark, model, verdicts):
    docs = with_conflicting_columns(make_corpus(spark, ROWS))
    with mock.patch.multiple(
        "barloom.llm.quality", _GRAMS_PER_SHARD=900, _TEXT_BYTES_PER_GROUP=2e4
    ):
        filtered = model.filter(docs)
    assert filtered.columns == docs.columns
    expected = sorted(
        (row.doc_id for row in verdicts if row.keep), key=lambda n: (n is not None, n)
    )
    assert [doc_id for (doc_id,) in collect_sorted(filtered, "doc_id")] == expected


def test_model_grows_with_training_data_up_to_max_documents(spark):
    sample_config = TrainingSample(share=0.5, least_documents=2, max_documents=12)
    small, large = (
        QualityModel.fit(
            make_corpus(spark, [doc(0, text) for text in TRUSTED_TEXTS[:count]]),
            sample_config,
        )
        for count in (10, 30)
    )
    assert (sample_config.size(1), small.seen.count(), large.seen.count()) == (2, 5, 12)
    assert large.weights.count() > 2 * small.weights.count()


def test_trains_on_all_distinct_trusted_texts(spark):
    texts = [f"the word{n}" for n in range(2500)]
    fitted = QualityModel.fit(
        make_corpus(spark, [doc(0, text) for text in texts + texts[:10]])
    )
    assert (fitted.seen.count(), len(fitted.vocabulary)) == (2500, 2501)


def test_perplexity_is_independent_of_shard_count(spark, verdicts):
    with mock.patch("barloom.llm.quality._GRAMS_PER_SHARD", 300):
        fitted = QualityModel.fit(
            make_corpus(spark, [doc(0, text) for text in TRUSTED_TEXTS])
        )
    assert fitted.counts.count() == 30
    expected = {row.doc_id: row.perplexity for row in verdicts}
    actual = dict(
        collect_sorted(
            fitted.judge(make_corpus(spark, CLEAN_DOCS + LOW_QUALITY_DOCS)),
            "doc_id",
            "perplexity",
        )
    )
    assert actual == {
        doc_id: expected[doc_id] for doc_id, *_ in CLEAN_DOCS + LOW_QUALITY_DOCS
    }


def test_large_corpus_is_scored_in_batches_with_identical_results(
    spark, model, verdicts
):
    with (
        mock.patch("barloom.llm.quality._LEAST_TEXT_BYTES_PER_TURN", 1000),
        mock.patch("barloom.llm.quality.settle", wraps=settle) as settle_spy,
    ):
        actual = model.judge(make_corpus(spark, ROWS)).collect()
    assert settle_spy.call_count == 4
    assert Counter(actual) == Counter(verdicts)


def test_handles_empty_input(spark):
    untrained = QualityModel.fit(make_corpus(spark, []))
    assert untrained.judge(make_corpus(spark, [])).isEmpty()
    assert collect_sorted(
        untrained.filter(make_corpus(spark, CLEAN_DOCS[:2])), "doc_id"
    ) == [(0,), (1,)]
