"""Resample sources to target weights using pivotal sampling (dependent rounding).

To upsample a source to 1.4 times its word count, each document is included once, and again with probability 0.4.
Independent draws would miss the target because of sampling variance. Instead, probability mass is randomly transferred
between two documents until one reaches 0 or 1. This preserves each document's expected copy count and the pair's
total word count (Deville and Tillé 1998, Srinivasan 2001).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import (
    join_nested_rows,
    document_key,
    nest_rows,
    repeat_rows,
    unnest_rows,
    iter_utf8_bytes,
)
from broadsheet.operators.skew import lookup_join, with_row_number, sliced_join
from broadsheet.staging import Pinned, checkpoint_and_measure


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan with the number of copies of each document.

    Rows with the same id, source and text form one sampling unit, whose row count is stored in ``repeats``.
    """

    units: Pinned

    def per_document(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, copies`` per input row. Sizes and targets count words."""
        rows = repeat_rows(self.units.table, "repeats", "nth")
        copies_expr = "copies div repeats + int(nth < copies % repeats) AS copies"
        return rows.selectExpr(
            "key.doc_id", "key.source", "size", "source_size", "target", copies_expr
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs``, unchanged, as many times as the plan specifies.

        A single shuffle interleaves the sources. Each partition is then sorted randomly to spread out the copies.
        """
        units = self.units.select("key", "copies", "repeats")
        key = document_key("source")
        joined = sliced_join(
            nest_rows(docs, key), units.table.where("copies >= repeats"), ["key"]
        )
        sampled = joined.selectExpr("row", "key", "copies div repeats AS times")
        remainder_units = units.where("copies % repeats > 0")
        if not remainder_units.table.isEmpty():
            duplicate_groups = join_nested_rows(
                docs, key, remainder_units, "inner"
            ).groupBy("key", "copies", "repeats")
            sampled = sampled.union(
                duplicate_groups.agg(F.first("row").alias("row")).selectExpr(
                    "row", "key", "copies % repeats"
                )
            )
        copies = repeat_rows(sampled, "times", "nth").select(
            "row", F.xxhash64("key", "nth").alias("draw")
        )
        return unnest_rows(copies.sortWithinPartitions("draw"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    fan_in: int = 128,
    seed: int = 0,
) -> SourceMix:
    """Plan a mix of ``share`` times the corpus word count, split across sources by ``weights`` (``source, weight``).

    Words are delimited by ASCII whitespace. No document is sampled more than ``max_copies`` times; a source's shortfall
    is redistributed to the other sources by weight. Each source ends within half a document of its target.
    The result depends on ``seed`` but not on partitioning or row order.

    Each source is hash-partitioned into tree leaves of about ``fan_in`` documents. Each node resolves all but at most
    one of its documents and passes that one to its parent, so a larger source adds tree depth rather than memory use.
    The document left at the root is rounded to the nearest copy count.

    A null source is treated like any other, and a source without a weight is not sampled. A null or empty text has
    size 0 and is never sampled. Ids may be null or duplicated, and every duplicate row counts. Empty input gives an
    empty mix.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(text.split()) for text in iter_utf8_bytes(texts)], pa.int64()
        )

    doc_sizes = docs.select(
        document_key("source").alias("key"), count_words("text").alias("size")
    )
    unit_counts = doc_sizes.groupBy("key", "size").agg(F.count("*").alias("repeats"))
    units = checkpoint_and_measure(
        unit_counts.withColumn("origin", F.struct("key.source"))
    ).table
    targets, max_units = _compute_source_targets(units, weights, share, max_copies)

    expected_copies = "repeats * if(size > 0, target / source_size, 0)"
    unresolved = lookup_join(units, targets, ["origin"]).selectExpr(
        *units.columns,
        "source_size",
        "target",
        f"floor({expected_copies}) AS copies",
        f"{expected_copies} - floor({expected_copies}) AS chance",
        f"xxhash64(key, {seed}) AS draw",
        f"pmod(xxhash64(key, {seed}), ceil(n_units / {fan_in})) AS node",
    )
    levels = []
    while not levels or fan_in ** len(levels) < max_units:
        levels.append(
            checkpoint_and_measure(
                unresolved.groupBy("origin", "node").applyInArrow(
                    _make_level_sampler(len(levels)), unresolved.schema
                )
            )
        )
        unresolved = (
            levels[-1]
            .table.where("chance > 0")
            .withColumn("node", F.expr(f"node div {fan_in}"))
        )
    resolved = reduce(
        DataFrame.union,
        [level.table.where("chance = 0") for level in levels[:-1]],
        levels[-1].table,
    )
    columns = (
        "key",
        "size",
        "repeats",
        "source_size",
        "target",
        "copies + int(chance >= 0.5) AS copies",
    )
    return SourceMix(replace(levels[0], table=resolved.selectExpr(*columns)))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = checkpoint_and_measure(
        docs.select("source", F.lit(0).alias("all")).distinct()
    ).table
    numbered = with_row_number(
        sources, ["all"], [F.col("source").asc_nulls_last()], "place"
    )
    return numbered.select(
        "source",
        F.lit(list(map(float, cycle)))[(F.col("place") - 1) % len(cycle)].alias(
            "weight"
        ),
    )


def pivotal_sample(
    probs: Sequence[float], sizes: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one probability to 0 or 1, preserving each expectation and the size-weighted sum."""
    probs, pivot = list(probs), None
    for current, draw in enumerate(rng.random(len(probs))):
        if not 0 < probs[current] < 1:
            continue
        if pivot is None:
            pivot = current
            continue
        pivot_gain = min(
            (1 - probs[pivot]) * sizes[pivot], probs[current] * sizes[current]
        )
        pivot_loss = min(
            (1 - probs[current]) * sizes[current], probs[pivot] * sizes[pivot]
        )
        recipient, donor = (
            (pivot, current)
            if draw * (pivot_gain + pivot_loss) < pivot_loss
            else (current, pivot)
        )
        mass = probs[pivot] * sizes[pivot] + probs[current] * sizes[current]
        probs[recipient] = min(1.0, mass / sizes[recipient])
        probs[donor] = min(1.0, max(0.0, mass - sizes[recipient]) / sizes[donor])
        pivot = next((unit for unit in (recipient, donor) if 0 < probs[unit] < 1), None)
    return np.array(probs)


def _make_level_sampler(level: int) -> Callable[[pa.Table], pa.Table]:
    def sample_node(units: pa.Table) -> pa.Table:
        units = units.sort_by("draw")
        rng = np.random.default_rng([level, abs(units["draw"][0].as_py())])
        probs = pivotal_sample(
            units["chance"].to_pylist(), units["size"].to_pylist(), rng
        )
        updated_columns = {
            "copies": units["copies"].to_numpy() + (probs == 1),
            "chance": probs % 1,
        }
        return pa.table(
            {
                name: updated_columns.get(name, units[name])
                for name in units.column_names
            }
        )

    return sample_node


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> tuple[Pinned, int]:
    """Return ``origin, source_size, n_units, target`` for each source, and the largest unit count of any source."""
    sizes = units.selectExpr(
        "origin", "size * repeats AS words", "1 AS unit", "0D AS weight"
    )
    by_source = sizes.union(
        weights.selectExpr("struct(source)", "0L", "0", "double(weight)")
    ).groupBy("origin")
    sources = checkpoint_and_measure(
        by_source.agg(
            *map(
                F.expr,
                ["sum(words) source_size", "sum(unit) n_units", "max(weight) weight"],
            )
        )
    )

    # Water-filling: each pass redistributes the shortfall of capped sources, until no further source hits its cap.
    words_per_weight = 0.0
    max_words = F.col("source_size") * float(max_copies)
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        total_words, capped_words, uncapped_weight, max_units = sources.table.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.max("n_units"),
        ).first()
        if (
            not uncapped_weight
            or (share * total_words - capped_words) / uncapped_weight
            <= words_per_weight
        ):
            target = F.least(F.col("weight") * words_per_weight, max_words).alias(
                "target"
            )
            return (
                sources.select("origin", "source_size", "n_units", target),
                max_units or 0,
            )
        words_per_weight = (share * total_words - capped_words) / uncapped_weight
