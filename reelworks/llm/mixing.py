"""Mix sources according to target weights, with exact word counts.

Each source's documents are put in a seeded random order and repeated until the source's budget is reached. They are
ordered by hash, so equal hash ranges split even the largest source evenly. The first pass sums the word counts per
source and range; the second sorts each range and adds the totals of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.columns import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    unwrap_rows,
    split_words,
    wrap_rows,
)
from reelworks.llm.ordered import sum_preceding, with_prefix_sum
from reelworks.scratch import materialize_lookup, materialize

_RANGES_PER_PARTITION = 2


@dataclass(frozen=True)
class MixBudget:
    """Size limits for the mix: ``share`` times the corpus word count, with at most ``max_epochs`` passes per source."""

    share: float = 1.5
    max_epochs: float = 2.0


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Return each ``source`` with a ``weight`` assigned round-robin from ``cycle``, in code point order, nulls last."""
    ranked = with_prefix_sum(
        docs.select("source").distinct(), "rank", F.lit(1), [F.asc_nulls_last("source")]
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source", weights[(F.col("rank") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget(), seed: int = 0
) -> DataFrame:
    """Add each row's word count (``size``), its source's ``source_size`` and ``target``, and the words ``taken``.

    ``weights`` has the columns ``source`` and ``weight``. Any budget a source cannot fill within ``max_epochs`` is
    redistributed to the others by weight. Per source, ``taken`` sums to the rounded target, counting all epochs.

    Null sources form their own group. Sources without a positive weight and null or empty texts contribute nothing.
    Duplicate rows are separate documents, and null ids are allowed. The result is deterministic given rows and seed.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (num_partitions * _RANGES_PER_PARTITION).bit_length()
    key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")
    keyed = wrap_rows(
        docs,
        _source_key(),
        key,
        F.col("doc_id"),
        F.size(split_words(F.col("text"))).cast("bigint").alias("size"),
    )
    keyed = keyed.withColumn("range", F.shiftright("key", 64 - range_bits))

    totals = materialize(
        keyed.groupBy("group", "range").agg(F.sum("size").alias("size"))
    )
    range_offsets = totals.select(
        "group", "range", sum_preceding("size", ["group"], ["range"]).alias("carried")
    )
    ranges = materialize_lookup(
        range_offsets.join(_compute_source_targets(totals, weights, budget), "group")
    )

    word_offset = F.col("carried") + sum_preceding(
        "size", ["group", "range"], ["key", "doc_id", "size"]
    )
    with_offsets = keyed.join(ranges, ["group", "range"]).withColumn(
        "before", word_offset
    )
    size = F.col("size")
    target = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        size, F.greatest(target % epoch_size - F.col("before"), F.lit(0))
    )
    taken = F.call_function("div", target, epoch_size) * size + partial_epoch_words
    return unwrap_rows(
        with_offsets,
        size=size,
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=taken,
    )


def mix_corpus(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget(), seed: int = 0
) -> DataFrame:
    """Build the corpus planned by ``plan_mix``, emitting each row once per zero-based ``epoch`` that includes it.

    The document that crosses a source's budget is truncated after the last word that fits.
    """
    planned = plan_mix(
        wrap_rows(docs, F.col("doc_id"), F.col("source"), F.col("text")),
        weights,
        budget,
        seed,
    )
    num_epochs = F.ceil(F.try_divide("taken", "size")).cast("int")
    repeated = planned.withColumn(
        "epoch", F.explode(F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs - 1)))
    )
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    text = F.col("row.text")
    truncated_text = F.when(remaining_words >= F.col("size"), text).otherwise(
        _truncate_to_words(text, remaining_words)
    )
    return unwrap_rows(repeated, text=truncated_text, epoch=F.col("epoch"))


def _source_key() -> Column:
    """Encode the source as a non-null join key, so that a join and a window on it share one shuffle."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("group")


def _compute_source_targets(
    totals: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    sizes = totals.groupBy("group").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight"))
    sources = materialize(sizes.join(source_weights, "group", "left"))
    weight = F.greatest("weight", F.lit(0.0))
    max_words = F.col("source_size") * float(budget.max_epochs)
    rate = 0.0
    while True:
        is_capped = max_words <= weight * rate
        remaining_words = F.sum("source_size") * float(budget.share) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            return sources.select(
                "group",
                "source_size",
                F.least(max_words, weight * rate).alias("target"),
            )
        rate = next_rate


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    spaced_words = F.split(
        text, f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"
    )
    return F.array_join(F.slice(spaced_words, 1, max_words.cast("int")), "")
