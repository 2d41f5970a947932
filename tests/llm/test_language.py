"""Test language identification against the reference model and on held-out texts."""

import pyarrow as pa
import pytest

from barloom.llm.frames import sample_texts
from barloom.llm.language import LanguageModel, encode_letters
from tests.builders import collect_sorted
from tests.llm.builders import (
    make_corpus,
    doc,
    edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.kneser_ney_by_definition import ReferenceModel


def test_cross_entropy_matches_reference_and_ties_resolve_to_first_language(spark):
    texts = {
        lang: [generate_text(150, seed, lang) for seed in range(3)]
        for lang in ("bb", "cc")
    }
    texts["twin"] = texts["cc"]
    train_rows = [
        doc(0, text, lang) for lang, lang_texts in texts.items() for text in lang_texts
    ]
    model = LanguageModel.fit(
        make_corpus(spark, [*train_rows, doc(1, "123", "digits"), doc(2, "abc", None)])
    )
    assert model.languages == ("bb", "cc", "twin")

    def encode(text):
        return encode_letters(pa.array([text]))[0]

    test_rows = [
        doc(0, generate_text(30, 9, "bb") + " 漢字", "bb"),
        doc(1, "  12 ДАНИ!! ро", "cc"),
    ]
    for row in model.identify(make_corpus(spark, test_rows)).collect():
        reference = ReferenceModel(list(map(encode, texts[row.lang])), 4, 2**15 - 2)
        assert (row.lang_pred, row.rejected) == (row.lang, False)
        assert row.cross_entropy == pytest.approx(
            reference.cross_entropy(encode(row.text)), rel=1e-4
        )
        assert row.score == pytest.approx({"bb": 1, "cc": 0.5}[row.lang], abs=1e-3)


def test_handles_held_out_texts_unknown_languages_and_edge_cases(spark):
    def generate_docs(seeds, *languages):
        return [
            doc(seed, generate_text(40, seed, lang), lang)
            for seed in seeds
            for lang in languages
        ]

    model = LanguageModel.fit(
        make_corpus(spark, generate_docs(range(400), "aa", "bb")), 300, 0.05
    )
    rows = generate_docs(range(400, 500), "aa", "bb", "cc") + edge_case_docs()
    docs = with_conflicting_columns(make_corpus(spark, rows), "lang_pred")
    predictions = model.identify(docs).drop("dotted.map").toPandas()

    known, unknown = (
        predictions.query(f"doc_id < 1000 and lang {op} 'cc'") for op in ("!=", "==")
    )
    assert (known.lang_pred == known.lang).all() and known.rejected.mean() < 0.15
    assert unknown.rejected.all() and predictions.score.between(0, 1).all()
    without_letters = predictions[predictions.doc_id.isin([1000, 1001, 1002, 1005])]
    assert set(zip(without_letters.lang_pred, without_letters.score, strict=True)) == {
        ("und", 0)
    }
    assert set(
        predictions[
            ~(predictions.doc_id < 1006) | (predictions.doc_id == 1003)
        ].lang_pred
    ) == {"aa"}
    assert len(predictions) == len(rows) and set(predictions.key) == {"mine"}


def test_handles_empty_input(spark):
    model = LanguageModel.fit(make_corpus(spark, []))
    assert model.identify(make_corpus(spark, [])).isEmpty()
    unknown = model.identify(make_corpus(spark, [doc(1, "ka")]))
    assert collect_sorted(unknown, "lang_pred", "score") == [("und", 0)]


def test_sample_is_capped_per_group_and_deduplicated(spark):
    rows = [doc(n, f"text {n % 700}", "aa") for n in range(2000)] + [
        doc(0, "rare", "bb")
    ] * 9
    sample = sample_texts(make_corpus(spark, rows), "lang", 5)
    assert collect_sorted(sample, "lang", "rank") == [
        *(("aa", n) for n in range(1, 6)),
        ("bb", 1),
    ]
    assert sample.select("text").distinct().count() == 6
