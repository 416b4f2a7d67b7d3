"""Resample the sources of a corpus to target weights using pivotal dependent rounding.

Every document in a source has the same, usually fractional, expected number of copies. The pivotal
method (Deville and Tillé, 1998) randomly transfers mass, measured in words, between two documents
with fractional counts until one count is an integer. This preserves each document's expected copies
as well as the source's total, which independent Bernoulli sampling would not.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lampboard.llm.frames import (
    DOC_KEY,
    Scratch,
    annotate_with_row_number,
    document_key,
    configure_session,
    store,
    unique_column_name,
)
from lampboard.llm.words import WORD_PATTERN
from lampboard.operators.joins import union_all
from lampboard.operators.ordering import with_position

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that determine the target word count for each value of ``source``, including null.

    The budget is ``scale`` times the total word count, split between sources by ``weights``. This
    is either a mapping, where missing sources have weight zero, or a sequence that is cycled over
    the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times its
    source's size, and the excess is redistributed to the other sources by weight. ``seed`` controls
    the sampling, and ``fan_in`` is the approximate number of documents rounded in each group.
    """

    weights: Weights
    scale: float = 1.0
    max_epochs: int = 2
    seed: int = 0
    fan_in: int = 256

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.fan_in < 2:
            raise ValueError(
                "Need weights, none of them negative, and a fan-in of two or more."
            )


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``copies`` columns to each row.

    A source's sampled word count differs from its target by at most half of one of its documents.
    Null or empty texts have no words and are never sampled. Duplicate rows count separately, and
    their copies differ by at most one. The result is independent of row order and partitioning.
    """

    def build_plan_columns(plan: Column, row_number: Column) -> Column:
        size_cols = (
            plan[name].alias(name) for name in ("size", "source_size", "target")
        )
        return struct(*size_cols, _copies_per_row(plan, row_number).alias("copies"))

    return annotate_with_row_number(
        docs, _compute_plan(docs, config), build_plan_columns, document_key("source")
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per copy assigned by ``plan_mixture``."""
    copies_col = unique_column_name(docs, "copies")

    def build_repeat_array(plan: Column, row_number: Column) -> Column:
        return struct(
            array_repeat(lit(0), _copies_per_row(plan, row_number).cast("int")).alias(
                copies_col
            )
        )

    planned = annotate_with_row_number(
        docs, _compute_plan(docs, config), build_repeat_array, document_key("source")
    )
    return planned.withColumn(copies_col, explode(copies_col)).drop(copies_col)


def _compute_plan(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    configure_session(docs.sparkSession)
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    # Wrap the source in a struct so that null sorts last and still works as a join key.
    source = struct(
        col("source").isNull().alias("unnamed"), col("source").alias("name")
    )
    doc_sizes = docs.select(
        *document_key("source"), source.alias("source"), size.alias("size")
    )
    with Scratch(docs.sparkSession) as scratch:
        units = doc_sizes.groupBy(*DOC_KEY, "source", "size").agg(
            count("*").alias("n_rows")
        )
        units = scratch.store(units, "sizes")
        sources = units.groupBy("source").agg(
            F.sum(col("size") * col("n_rows")).alias("source_size"),
            count("*").alias("n_units"),
        )
        sources = scratch.store(_with_weights(sources, config.weights), "sources")
        units_with_targets = units.join(
            _with_targets(sources, config.scale, config.max_epochs), "source"
        )
        max_units = sources.agg(F.max("n_units")).first()[0] or 0
        return store(
            _apply_dependent_rounding(units_with_targets, max_units, config, scratch),
            "mixture",
        )


def _copies_per_row(plan: Column, row_number: Column) -> Column:
    """Split a document's total copies evenly across its duplicate rows."""
    return floor((plan["copies"] + row_number - 1) / plan["n_rows"])


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        joined = sources.join(
            weights_df, col("source.name").eqNullSafe(col("name")), "left"
        )
        return joined.drop("name").fillna({"weight": 0.0})
    cycled_weight = lit([float(weight) for weight in weights])[
        col("position") % len(weights)
    ]
    return (
        with_position(sources, ["source"])
        .withColumn("weight", cycled_weight)
        .drop("position")
    )


def _with_targets(sources: DataFrame, scale: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling.

    Raise the words per unit of weight until the budget is allocated or no source can take more.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (scale * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, weight * level)).drop(
                "weight"
            )
        level = next_level


def _apply_dependent_rounding(
    units: DataFrame, max_units: int, config: MixtureConfig, scratch: Scratch
) -> DataFrame:
    """Assign each document an integer number of ``copies``, totalled over its ``n_rows`` rows.

    ``mass`` is the fractional part of a document's expected copies, measured in words. Each source
    is reduced as a tree: a node resolves all but at most one of its documents and passes that one
    to the next level. The last remaining document is rounded to the nearest integer.
    """
    size, mass = col("size"), col("mass")
    sampling_rate = when(size > 0, col("target") / col("source_size")).otherwise(0.0)
    expected_copies = sampling_rate * col("n_rows")
    pending = units.withColumns(
        {"copies": floor(expected_copies), "mass": expected_copies % 1 * size}
    )
    is_fractional = (mass > 0) & (mass < size)
    resolved, subtree_size = [], 1
    while subtree_size < max_units:
        subtree_size *= config.fan_in
        doc_hash = xxhash64(*DOC_KEY, lit(config.seed), lit(subtree_size))
        node = pmod(doc_hash, ceil(col("n_units") / subtree_size))
        draw = shiftrightunsigned(xxhash64(doc_hash), 11) / 2.0**53
        bucketed = pending.withColumns({"node": node, "draw": draw})
        sampled = bucketed.groupBy("source", "node").applyInArrow(
            _pivotal_sample_node, bucketed.schema.toNullable()
        )
        sampled = scratch.store(sampled.drop("node", "draw"), "pivots")
        resolved.append(sampled.filter(~is_fractional))
        pending = sampled.filter(is_fractional)
    copies = col("copies") + (2 * mass > size).cast("long")
    return union_all([*resolved, pending]).select(
        *DOC_KEY, "size", "source_size", "target", "n_rows", copies.alias("copies")
    )


def pivotal_sample(
    masses: list[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Transfer mass between entries until at most one is strictly between 0 and its size.

    If ``draws`` are uniform between 0 and 1, each entry's mass is preserved in expectation.
    """
    masses, pivot = list(masses), None
    for current in [i for i, mass in enumerate(masses) if 0 < mass < sizes[i]]:
        if pivot is None:
            pivot = current
            continue
        total = masses[pivot] + masses[current]
        min_mass = max(total - sizes[current], 0)
        max_mass = min(total, sizes[pivot])
        pivot_wins = draws[current] * (max_mass - min_mass) < masses[pivot] - min_mass
        winner, loser = (pivot, current) if pivot_wins else (current, pivot)
        masses[winner] = min(total, sizes[winner])
        masses[loser] = total - masses[winner]
        pivot = next((i for i in (winner, loser) if 0 < masses[i] < sizes[i]), None)
    return masses


def _pivotal_sample_node(node: pa.Table) -> pa.Table:
    # Process large documents first so that the one left unresolved tends to be small.
    node = node.sort_by(
        [("size", "descending"), *((name, "ascending") for name in DOC_KEY)]
    )
    masses = pivotal_sample(
        *(node[name].to_pylist() for name in ("mass", "size", "draw"))
    )
    return node.set_column(
        node.column_names.index("mass"), "mass", pa.array(masses, pa.float64())
    )
