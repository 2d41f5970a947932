"""Mix the sources of a corpus to target weights, with exact word budgets.

Each source's documents are ordered pseudorandomly by hash. The source is repeated for as many full
epochs as its budget allows, and the final partial epoch is truncated where the running total
reaches the budget.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.frames import (
    nest_input_columns,
    div,
    broadcast_if_small,
    unnest_input_columns,
)
from barloom.llm.ranges import PrefixSums

# Weights keyed by source name, or a sequence cycled over sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.ifnull(text, F.lit("")), F.lit(r"\S+")).cast("long")


def plan_mix(
    doc_sizes: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each row to sample, given ``doc_id``, ``source`` and ``size``.

    Allocates ``fraction`` of the total size across sources by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed by weight. Adds
    ``source_size``, ``target`` and ``taken``. ``taken`` includes repeats and sums to the rounded
    target for each source.

    Null is treated as a regular source, and sources missing from a weight mapping get weight 0. A
    null size counts as 0. Null ids and duplicate rows are mixed normally, and empty input gives
    empty output. Other columns pass through, except that results replace columns of the same name.
    """
    size = F.greatest(F.col("size"), F.lit(0)).cast("long")
    keyed = nest_input_columns(
        doc_sizes,
        # Wrap the source in a struct to make the join key null-safe.
        source=F.struct(F.col("source").cast("string").alias("name")),
        size=size,
        draw=F.xxhash64(F.lit(seed), "doc_id", size),
    )
    prefix_sums = PrefixSums(keyed, "source", "draw", F.col("size"))
    targets = _with_source_targets(
        prefix_sums.totals("source_size"), weights, fraction, max_epochs
    )
    with_targets = prefix_sums.with_sum_before("before").join(
        broadcast_if_small(targets), "source"
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    last_epoch_amount = F.least(
        "size", F.greatest(budget % epoch_size - F.col("before"), F.lit(0))
    )
    return unnest_input_columns(
        with_targets,
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=div(budget, epoch_size) * F.col("size") + last_epoch_amount,
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply ``plan_mix`` by word count, returning one row per document and zero-based ``epoch``.

    At most one row per source has its ``text`` truncated, after the word that fills the budget.
    Unsampled documents, null texts and texts with no words are dropped.
    """
    text = F.col("text")
    doc_sizes = docs.select(
        "doc_id", "source", word_count(text).alias("size"), F.struct("*").alias("doc")
    )
    plan = plan_mix(doc_sizes, weights, fraction, max_epochs, seed).filter(
        F.col("taken") > 0
    )

    size = F.col("size")
    epoch = F.col("epoch")
    text = F.col("doc.text")
    last_epoch = div(F.col("taken") - 1, size).cast("int")
    exploded = plan.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    remaining_words = F.col("taken") - epoch * size
    truncated = F.when(
        remaining_words < size, _first_words(text, remaining_words)
    ).otherwise(text)
    doc = F.col("doc").withField("text", truncated).withField("epoch", epoch)
    return exploded.select(doc.alias("doc")).select("doc.*")


def _with_source_targets(
    sources: DataFrame, weights: Weights, fraction: float, max_epochs: int
) -> DataFrame:
    """Add each source's target by water-filling. The global windows cover one row per source.

    Sources reach their caps in order of cap-to-weight ratio. Assuming all earlier sources are
    capped gives each source a candidate level: the remaining budget per unit of remaining weight.
    The actual level is the maximum of these.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    by_cap_ratio = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    all_rows = by_cap_ratio.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding = by_cap_ratio.rowsBetween(Window.unboundedPreceding, -1)

    remaining_budget = fraction * F.sum("source_size").over(all_rows) - F.zeroifnull(
        F.sum(cap).over(preceding)
    )
    remaining_weight = F.sum(weight).over(all_rows) - F.zeroifnull(
        F.sum(weight).over(preceding)
    )
    return (
        sources.withColumn("weight", _source_weight(weights))
        .withColumn(
            "level",
            F.when(weight > 0, F.try_divide(remaining_budget, remaining_weight)),
        )
        .withColumn(
            "target", F.least(cap, weight * F.zeroifnull(F.max("level").over(all_rows)))
        )
        .select("source", "source_size", "target")
    )


def _source_weight(weights: Weights) -> Column:
    name = F.col("source.name")
    is_mapping = isinstance(weights, Mapping)
    values = [float(value) for value in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if is_mapping:
        pairs = zip(weights, values, strict=True)
        return F.coalesce(
            *[F.when(name.eqNullSafe(key), value) for key, value in pairs], F.lit(0.0)
        )
    source_index = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    return F.get(F.lit(values), source_index % len(values))


def _first_words(text: Column, count: Column) -> Column:
    return F.array_join(
        F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, count.cast("int")), ""
    )
