"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.session import create_literal_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ren tu sa vel on di par".split(),
    "bb": "sch ün ger ach keit zu ber tz äu pf".split(),
    "cc": "да ни ро ве ст ко лу ми же ть".split(),
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "_row _range _place key id count rank shard doc_key Score draw found path".split()
)


def generate_text(words: int, seed: int = 0, lang: str = "aa") -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    tokens = [
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[n : n + 9]).capitalize() + "." for n in range(0, words, 9)
    )


def replace_random_words(text: str, num_edits: int, seed: int = 0) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def passes_luhn(card_number: str) -> bool:
    """Return whether a 16-digit card number passes the Luhn check."""
    digits = list(map(int, card_number))
    return (
        sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    ) % 10 == 0


def doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
):
    """Build a row matching ``DOCUMENTS_SCHEMA``."""
    return doc_id, text, lang, source, text and len(text) or None


def make_corpus(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``doc`` rows."""
    return create_literal_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def edge_case_docs(first_id: int = 1000) -> list[tuple]:
    """Return rows with nulls in each column, empty, long and identical texts, and a duplicate."""
    texts = [
        None,
        "",
        " \t\r\n",
        generate_text(60_000, 77),
        "x" * 100_000,
        "😀 ?!",
        generate_text(80, 78),
    ]
    rows = [doc(first_id + offset, text) for offset, text in enumerate(texts)]
    unlabelled = doc(first_id + len(texts), generate_text(80, 78), None, None)
    return [*rows, rows[-1], unlabelled, doc(None, generate_text(80, 79))]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with internal or output names, plus an unhashable map column."""
    conflicting_cols = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, *extra_names], F.lit("mine")
    )
    return df.withColumns(
        conflicting_cols | {"dotted.map": F.create_map(F.lit(1), F.lit(2))}
    )
