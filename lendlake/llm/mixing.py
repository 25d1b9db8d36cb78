"""Mix sources to target weights by pivotal rounding of each document's copy count.

A source's target determines the expected copy count of each of its documents, e.g. 1.4. The integer
part is always included. The fractional parts are rounded with the pivotal method (Deville and Tillé,
1998): two documents are paired, and expected word count is randomly transferred between them until
one has an inclusion probability of 0 or 1. This preserves each document's expectation and, unlike
Bernoulli sampling, the source's total. The undecided document is paired again. Pairing runs as a tree
reduction in which each small group passes its one undecided document up, so no task needs a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import coalesce_zero
from lendlake.functions.draws import seeded_fraction, seeded_index
from lendlake.llm.expressions import WORD_PATTERN, repeat_rows, sha256, text_or_empty
from lendlake.operators.joins import union_all
from lendlake.operators.ordering import assign_dense_ids
from lendlake.settings import require_count
from lendlake.sources.shipping import distribute_package
from lendlake.sources.workspace import materialize, temporary_steps


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, with at most ``max_copies`` of each document.

    ``fan_in`` is the approximate number of documents per node of the rounding tree.
    """

    budget: float = 1.5
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.budget < math.inf:
            raise ValueError(
                f"budget must be a finite number of at least 0, not {self.budget!r}"
            )
        require_count("max_copies", self.max_copies)
        require_count("fan_in", self.fan_in, minimum=2)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin in code point order, nulls last."""
    sources = materialize(
        docs.select(
            F.isnull("source").alias("unnamed"), F.col("source").cast("string")
        ).distinct()
    )
    numbered = assign_dense_ids(sources, ["unnamed", "source"], "number")
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


def with_source_targets(
    sources: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add each source's ``target`` word count, given its ``source_size`` and ``weight``.

    The budget is allocated by weight. Targets are capped at ``max_copies`` times the source size, and the excess
    is redistributed until none exceeds its cap. Budget that no positive-weight source can absorb is left unused.
    """
    weight = F.col("weight")
    cap = F.col("source_size").cast("double") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            coalesce_zero(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (config.budget * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = next_words_per_weight


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` per input row.

    Sizes are in words. A source's sampled word count is within half a document of its target. The
    result is deterministic for given rows and seed, regardless of partitioning or retries.

    Null is treated as a regular source. Sources without a positive weight in ``weights`` get no copies,
    and multiple weights for one source are summed. Texts that are null or have no words have size 0 and
    are never sampled. Ids may be null or duplicated; rows with the same id, source and text split their
    copies as evenly as possible. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    rows = repeat_rows(_compute_copy_counts(docs, weights, config), "n_rows", "nth")
    sampled_words = (_copies_per_row() * F.col("size")).alias("taken")
    return rows.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _copies_per_row().alias("copies"),
        sampled_words,
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``plan_mix`` copy count, preserving the input columns.

    Rows with the same id, source and text split their copies, with the remainder going to the rows whose
    JSON serialization has the lowest SHA-256. Texts are shuffled only if the plan is too large to broadcast.
    """
    keyed_docs = docs.select(
        _document_digest().alias("identity"), F.struct("*").alias("row")
    )
    copy_counts = (
        _compute_copy_counts(docs, weights, config)
        .filter(F.col("copies") > 0)
        .select("identity", "n_rows", "copies")
    )
    rows = keyed_docs.join(materialize(copy_counts.filter("n_rows = 1")), "identity")
    if not (duplicate_counts := copy_counts.filter("n_rows > 1")).isEmpty():
        duplicates = materialize(
            keyed_docs.join(duplicate_counts, "identity").withColumn(
                "tie", F.sha2(F.to_json("row"), 256)
            )
        )
        numbered = assign_dense_ids(
            duplicates, ["tie"], "nth", by=["identity"], after=-1
        )
        rows = rows.union(
            numbered.withColumn("copies", _copies_per_row()).select(*rows.columns)
        )
    return repeat_rows(rows, "copies", "nth").select("row.*")


def pivotal_round(
    probs: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving their expectations and size-weighted sum."""
    probs, pivot = list(probs), 0
    for i in range(1, len(probs)):
        pivot_words = probs[pivot] * sizes[pivot]
        pair_words = pivot_words + probs[i] * sizes[i]
        lower = max(0, pair_words - sizes[i])
        upper = min(pair_words, sizes[pivot])
        receiver, donor = (
            (pivot, i)
            if draws[i] * (upper - lower) < pivot_words - lower
            else (i, pivot)
        )
        if pair_words >= sizes[receiver]:
            probs[receiver], probs[donor], pivot = (
                1.0,
                min(1.0, (pair_words - sizes[receiver]) / sizes[donor]),
                donor,
            )
        else:
            probs[receiver], probs[donor], pivot = (
                pair_words / sizes[receiver],
                0.0,
                receiver,
            )
    return probs


def _copies_per_row() -> Column:
    """Return the copy count for the ``nth`` (0-based) of ``n_rows`` duplicate rows."""
    return F.expr("copies DIV n_rows + bigint(nth < copies % n_rows)")


def _document_digest() -> Column:
    return sha256(F.concat(F.to_json(F.struct("doc_id", "source")), text_or_empty()))


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    per_source = per_source.withColumnRenamed("source", "matched_source")
    return df.join(
        per_source, F.col("source").eqNullSafe(F.col("matched_source")), "left"
    ).drop("matched_source")


def _compute_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per distinct document, with the total ``copies`` across its ``n_rows`` duplicate rows."""
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        _document_digest().alias("identity"),
        "doc_id",
        F.col("source").cast("string"),
        word_count.alias("size"),
    )
    weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    with temporary_steps() as persist_result:
        distinct_docs = materialize(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows"))
        )
        sources = distinct_docs.groupBy("source").agg(
            F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
            F.ceil(F.count("*") / config.fan_in).alias("leaves"),
        )
        sources = materialize(_join_on_source(sources, weights).fillna({"weight": 0.0}))
        expected_copies = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size") * F.col("n_rows")
        ).otherwise(0.0)
        bucketed = _join_on_source(
            distinct_docs, with_source_targets(sources, config)
        ).withColumns(
            {
                "certain": F.floor(expected_copies),
                "chance": expected_copies - F.floor(expected_copies),
                "node": seeded_index(
                    "identity", F.col("leaves"), config.seed, "mix leaf"
                ),
            }
        )
        rounded = _tree_round_probabilities(
            bucketed, sources.agg(coalesce_zero(F.max("leaves"))).first()[0], config
        )
        copies = F.col("certain") + F.round("chance").cast("long")
        return persist_result(
            rounded.select(
                *distinct_docs.columns, "source_size", "target", copies.alias("copies")
            )
        )


def _tree_round_probabilities(
    df: DataFrame, max_nodes: int, config: MixConfig
) -> DataFrame:
    """Round ``chance`` to 0 or 1 by tree reduction, leaving at most one fractional value per source."""
    distribute_package(df.sparkSession)
    is_decided = F.col("chance").isin(0.0, 1.0)
    levels = []
    while True:
        with_draws = df.withColumn(
            "draw", seeded_fraction("identity", config.seed, f"mix level {len(levels)}")
        )
        level = (
            with_draws.groupBy("source", "node")
            .applyInArrow(_round_node, with_draws.schema)
            .drop("draw")
        )
        if max_nodes <= 1:
            return union_all([*levels, level])
        level = materialize(level)
        levels.append(level.filter(is_decided))
        df = level.filter(~is_decided).withColumn(
            "node", F.expr(f"node DIV {config.fan_in}")
        )
        max_nodes = math.ceil(max_nodes / config.fan_in)


def _round_node(node: pa.Table) -> pa.Table:
    # Round the longest documents first, while enough others remain to absorb their rounding error.
    node = node.sort_by([("size", "descending"), ("identity", "ascending")])
    probs, sizes, draws = (
        node[name].to_numpy().copy() for name in ("chance", "size", "draw")
    )
    is_fractional = probs > 0
    probs[is_fractional] = pivotal_round(
        *(values[is_fractional].tolist() for values in (probs, sizes, draws))
    )
    return node.set_column(
        node.schema.get_field_index("chance"), node.field("chance"), pa.array(probs)
    )
