"""An exact, size-aware Jaccard similarity self-join on word shingles.

The join uses prefix filtering: with shingles ordered rarest first, two similar sets share at least one
shingle in their prefixes, and at least two if the prefixes are extended by one. Following Deng, Tao
and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018):

* small sets enumerate the two-shingle subsets of their prefix and join on those, which avoids the
  long posting lists of common phrases;
* large sets, which would have too many subsets, scan the posting list of each prefix shingle;
* the size boundary between the two is chosen to minimize the estimated cost.

Posting lists are segmented by set size, and a set scans only the segments that can contain a match.
Every candidate pair is verified against the full sets, with shingles represented as 64-bit hashes.

Duplicate groups are never expanded into pairs, and identical texts share one set. To find components,
each set is first compared with a representative from its posting lists, which clusters near-duplicates
into partial components (the ``star`` column) in linear time. Templated pages can leave a posting list
skewed, with many different components. Such lists are repeatedly hash-partitioned into small tiles, and
components are merged along the best matches in each tile. The final scan skips only pairs that are
already in the same component, so the result is exact.
"""

from __future__ import annotations

import math
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.expressions import WORD_PATTERN, text_or_empty
from lendlake.llm.selection import drop_duplicate_rows
from lendlake.llm.shingle_ranking import (
    PARITY_WORDS,
    SimilarityConfig,
    build_ranked_sets,
    text_digest,
)
from lendlake.operators.graphs import connected_components, contract_edges
from lendlake.operators.joins import join_summary
from lendlake.operators.ordering import top_per_group
from lendlake.sources.workspace import materialize, temporary_steps

# Approximate cost of writing, shuffling and sorting one index entry, in posting list scan steps.
INDEX_ENTRY_COST = 100
# Largest size boundary to evaluate. Above it, a set would have more subsets than shingles.
MAX_SIZE_BOUNDARY = 128
# Target tile size, and the number of tile candidates verified per set in each round. Neither affects results.
ENTRIES_PER_TILE = 16
CANDIDATES_PER_ROUND = 4

_NO_COMPONENT = -1


def find_similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    size_boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) per row.

    Words are compared after lowercasing A-Z. A text shorter than the shingle size forms a single shingle.
    A null text or one without words has no shingles, matches nothing and keeps its own id. Rows are matched
    on text only, so ids may be duplicated or null; a component with only null ids has a null id. Other
    columns are ignored, and empty input returns an empty DataFrame. ``size_boundary`` overrides the
    maximum size of a small set and does not affect results.
    """
    texts = _compute_components(docs, similarity, size_boundary)
    rows = docs.select(F.col("doc_id").cast("long"), text_digest()).join(
        texts, "digest"
    )
    component_id = F.when(F.col("size") > 0, F.col("leader.first_id")).otherwise(
        F.col("doc_id")
    )
    return rows.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving the input schema.

    Rows without words are singleton components and are all kept. Ties between texts with the same id are
    broken by lowest SHA-256, and ties between rows with the same id and text by their JSON sort order.
    """
    with temporary_steps() as persist_result:
        texts = _compute_components(docs, similarity, None).filter("size > 0")
        rows = (
            docs.select(F.col("doc_id").cast("long"), text_digest())
            .groupBy("doc_id", "digest")
            .count()
        )
        is_canonical = F.expr("digest = leader.digest AND doc_id <=> leader.first_id")
        duplicates = (
            rows.join(texts, "digest")
            .withColumn("wins", is_canonical)
            .filter("NOT wins OR count > 1")
        )
        return drop_duplicate_rows(
            docs,
            text_digest(),
            persist_result(duplicates),
            spared=~text_or_empty().rlike(WORD_PATTERN),
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    size_boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to those texts.

    The pairs have ``left_id``, ``right_id``, ``overlap`` and ``jaccard``. Each text is identified by its
    smallest id, and the second DataFrame maps each ``doc_id`` to that ``representative_id``. Edge cases are
    handled as in ``find_similarity_components``, which stays linear where near-duplicates make this quadratic.
    """
    with temporary_steps() as persist_result:
        sets = materialize(build_ranked_sets(docs, similarity))
        entries = materialize(
            _build_inverted_index(sets, similarity, size_boundary)
        ).withColumn("star", F.lit(None).cast("long"))
        edges = _verified(
            _generate_candidate_pairs(entries, similarity), sets, similarity
        )
        id_columns = ["probe.first_id", "other.first_id"]
        edges = edges.select(
            F.least(*id_columns).alias("left_id"),
            F.greatest(*id_columns).alias("right_id"),
            "overlap",
            "jaccard",
        )
        representatives = persist_result(
            sets.select("digest", F.col("first_id").alias("representative_id"))
        )
        return persist_result(edges), docs.select("doc_id", text_digest()).join(
            representatives, "digest"
        ).drop("digest")


def choose_size_boundary(sets: DataFrame, similarity: SimilarityConfig) -> int:
    """Return the size up to which ranked ``sets`` should enumerate subsets rather than scan, to minimize total cost."""
    prefix_length = _prefix_length(similarity)
    scan_cost = prefix_length * INDEX_ENTRY_COST + F.col("list_lengths")
    enumeration_cost = prefix_length * (prefix_length + 1) / 2 * INDEX_ENTRY_COST
    eligible_sets = sets.filter(
        F.isnotnull("list_lengths") & (F.col("size") <= MAX_SIZE_BOUNDARY)
    )
    costs_by_size = sorted(
        eligible_sets.groupBy("size").agg(F.sum(enumeration_cost - scan_cost)).collect()
    )
    sizes, extra_costs = zip((0, 0.0), *costs_by_size)
    return min(zip(accumulate(extra_costs), sizes))[1]


def _compute_components(
    docs: DataFrame, similarity: SimilarityConfig, size_boundary: int | None
) -> DataFrame:
    """Return ``digest``, ``size`` and ``leader`` (the component's canonical text) for each distinct text."""
    with temporary_steps() as persist_result:
        sets = materialize(build_ranked_sets(docs, similarity))
        entries = materialize(_build_inverted_index(sets, similarity, size_boundary))
        representative_edges = _verified(
            _find_representative_candidates(entries, similarity), sets, similarity
        )
        partial_components = _links_to_components(
            representative_edges.select("probe_id", "other_id")
        )
        partial_components = _merge_skewed_components(
            partial_components, entries, sets, similarity
        )
        edges = _verified(
            _generate_candidate_pairs(
                materialize(_with_components(entries, partial_components)), similarity
            ),
            sets,
            similarity,
        )
        components = _links_to_components(
            partial_components.union(edges.select("probe_id", "other_id"))
        )

        texts = sets.join(components, F.col("set_id") == F.col("node"), "left").select(
            "digest",
            "first_id",
            "size",
            F.coalesce("component", "set_id").alias("component"),
        )
        sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
        leaders = texts.groupBy("component").agg(F.min(sort_key).alias("leader"))
        return persist_result(
            join_summary(texts, leaders, "component").select("digest", "size", "leader")
        )


def _min_overlap(similarity: SimilarityConfig) -> Column:
    return F.expr(f"(size * {similarity.percent} + 99) DIV 100")


def _prefix_length(similarity: SimilarityConfig) -> Column:
    """Return how many leading shared shingles to index so that every similar set contains at least one of them."""
    return (F.size("shared") - _min_overlap(similarity) + 1).cast("int")


def _build_inverted_index(
    sets: DataFrame, similarity: SimilarityConfig, size_boundary: int | None
) -> DataFrame:
    """Build the posting lists: one row per set and ``key``, which is a shingle or a two-shingle subset.

    ``reach`` is an upper bound on the overlap with another set if this is their first common key.
    Entries with ``probes`` set search for matches no larger than themselves; the rest are only indexed.
    """
    size_boundary = (
        choose_size_boundary(sets, similarity)
        if size_boundary is None
        else size_boundary
    )
    size = F.col("size")
    prefix_length = _prefix_length(similarity)
    sets = sets.filter(F.isnotnull("list_lengths")).withColumns(
        {
            "n_shared": F.size("shared"),
            "typicality": F.col("list_lengths") / (size - _min_overlap(similarity) + 1),
        }
    )
    set_columns = ["set_id", "size", "n_shared", "parity", "typicality"]

    # Sets small enough to match on a single shingle may have no subset in common, so they must scan too.
    needs_scan = (size > size_boundary) | (_min_overlap(similarity) == 1)
    can_match_large = 100 * size >= similarity.percent * (size_boundary + 1)
    postings = sets.filter(needs_scan | can_match_large).select(
        *set_columns,
        needs_scan.alias("probes"),
        F.posexplode(F.slice("shared", 1, prefix_length)).alias("skipped", "key"),
    )

    def build_subsets_ending_at(last: Column, index: Column) -> Column:
        return F.transform(
            F.slice("shared", 1, index),
            lambda first: F.struct(index - 1, F.xxhash64(first, last)),
        )

    all_subsets = F.flatten(
        F.transform(F.slice("shared", 1, prefix_length + 1), build_subsets_ending_at)
    )
    subsets = sets.filter(size <= size_boundary).select(
        *set_columns, F.lit(True), F.inline(all_subsets)
    )
    return (
        postings.union(subsets)
        .withColumn("reach", F.col("n_shared") - F.col("skipped"))
        .drop("skipped")
    )


def _meets_threshold(
    overlap: Column, total_size: Column, similarity: SimilarityConfig
) -> Column:
    """Return whether two sets with a combined ``total_size`` and the given ``overlap`` meet the Jaccard threshold."""
    return (
        overlap.cast("long") * (100 + similarity.percent)
        >= total_size * similarity.percent
    )


def _parity_overlap_bound() -> Column:
    """Bound the overlap of ``probe`` and ``other``: each differing parity bit implies a shingle in only one set."""
    hamming_distance = sum(
        F.bit_count(F.col("probe.parity")[word].bitwiseXOR(F.col("other.parity")[word]))
        for word in range(PARITY_WORDS)
    )
    return (F.col("probe.n_shared") + F.col("other.n_shared") - hamming_distance) / 2


def _passes_overlap_filters(similarity: SimilarityConfig) -> Column:
    """Return whether the ``probe`` and ``other`` entries pass both the positional and the parity filter."""
    bound = F.least("probe.reach", "other.reach", _parity_overlap_bound())
    return _meets_threshold(
        bound, F.col("probe.size") + F.col("other.size"), similarity
    )


def _nest_as_struct(name: str, rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Select ``keys`` and a struct called ``name`` that holds all columns."""
    return rows.select(*keys, F.struct("*").alias(name))


def _find_representative_candidates(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return at most one candidate per set: the most typical of its posting lists' representatives that may match.

    A posting list's representative is its set with the highest ``typicality``.
    """
    representative = F.max_by("other", F.struct("other.typicality", "other.set_id"))
    posting_lists = (
        _nest_as_struct("other", entries, "key")
        .groupBy("key")
        .agg(representative.alias("other"), F.count("*").alias("length"))
    )
    pairs = join_summary(
        _nest_as_struct("probe", entries, "key"),
        posting_lists.filter(F.col("length") > 1),
        "key",
    )
    pairs = pairs.filter(
        (F.col("probe.set_id") != F.col("other.set_id"))
        & _passes_overlap_filters(similarity)
    )
    return pairs.groupBy(F.col("probe.set_id").alias("probe_id")).agg(
        representative["set_id"].alias("other_id")
    )


def _links_to_components(edges: DataFrame) -> DataFrame:
    return connected_components(contract_edges(edges))


def _with_components(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Add each entry's component id as ``star``, which is null for a set with no known match."""
    members = components.union(
        components.select("component", "component").distinct()
    ).toDF("set_id", "star")
    return entries.join(members, "set_id", "left")


def _merge_skewed_components(
    components: DataFrame,
    entries: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge components in skewed posting lists. Rounds take linear time and repeat while each halves the scan cost."""
    columns, previous_cost = entries.columns, math.inf
    for iteration in count():
        labeled_entries = _with_components(entries, components).withColumn(
            "star", F.coalesce("star", "set_id")
        )
        skewed_lists = materialize(_find_skewed_posting_lists(labeled_entries))
        cost = skewed_lists.agg(F.sum("meetings")).first()[0]
        if not cost or cost > previous_cost / 2:
            return components
        tile = F.pmod(
            F.xxhash64("key", "set_id", F.lit(iteration)),
            F.ceil(F.col("length") / ENTRIES_PER_TILE),
        )
        tiled_entries = materialize(
            labeled_entries.join(skewed_lists, "key").select(
                *columns, "star", tile.alias("tile")
            )
        )
        edges = _verified(
            _find_tile_candidates(tiled_entries, similarity), sets, similarity
        ).select("probe_id", "other_id")
        if (edges := materialize(edges)).isEmpty():
            return components
        components = _links_to_components(components.union(edges))
        entries = tiled_entries.select(*columns)
        previous_cost = cost


def _find_skewed_posting_lists(entries: DataFrame) -> DataFrame:
    """Return the posting lists with more cross-component pairs (``meetings``) than tiling them would produce."""
    member_count = F.col("count").cast("double")
    pair_count = (F.sum(member_count) ** 2 - F.sum(member_count**2)).alias("meetings")
    posting_lists = (
        entries.groupBy("key", "star")
        .count()
        .groupBy("key")
        .agg(F.sum("count").alias("length"), pair_count)
    )
    return posting_lists.filter(F.col("meetings") > F.col("length") * ENTRIES_PER_TILE)


def _find_tile_candidates(
    tiled_entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's top candidates from other components that share a tile with it and pass the overlap filters."""
    pairs = _nest_as_struct("probe", tiled_entries, "key", "tile").join(
        _nest_as_struct("other", tiled_entries, "key", "tile"), ["key", "tile"]
    )
    score = (
        _parity_overlap_bound() / (F.col("probe.size") + F.col("other.size"))
    ).alias("promise")
    id_columns = [
        F.col(f"{side}.set_id").alias(f"{side}_id") for side in ("probe", "other")
    ]
    pairs = pairs.filter(
        (F.col("probe.star") != F.col("other.star"))
        & _passes_overlap_filters(similarity)
    ).select(*id_columns, score)
    return top_per_group(
        pairs.distinct(),
        ["probe_id"],
        [F.desc("promise"), "other_id"],
        CANDIDATES_PER_ROUND,
    )


def _generate_candidate_pairs(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all pairs of sets that share a posting list and pass the filters, except those in the same component."""
    entries = entries.fillna({"star": _NO_COMPONENT})
    segment_keys = [
        "key",
        F.col("size").alias("segment_size"),
        F.col("star").alias("segment_star"),
    ]
    segments = entries.groupBy(*segment_keys).agg(
        F.max("reach").alias("reach"), F.min("set_id").alias("lowest_id")
    )

    def precedes_probe(id_column: str) -> Column:
        size = F.col("segment_size")
        probe_size = F.col("probe.size")
        return (size < probe_size) | (
            (size == probe_size) & (F.col(id_column) < F.col("probe.set_id"))
        )

    probed_segments = join_summary(
        _nest_as_struct("probe", entries.filter("probes"), "key"), segments, "key"
    ).filter(
        (
            (F.col("segment_star") != F.col("probe.star"))
            | (F.col("segment_star") == _NO_COMPONENT)
        )
        & precedes_probe("lowest_id")
        & _meets_threshold(
            F.least("probe.reach", "reach"),
            F.col("probe.size") + F.col("segment_size"),
            similarity,
        )
    )
    pairs = probed_segments.join(
        _nest_as_struct("other", entries, *segment_keys),
        ["key", "segment_size", "segment_star"],
    )
    pairs = pairs.filter(
        precedes_probe("other.set_id") & _passes_overlap_filters(similarity)
    )
    return pairs.select(
        F.col("probe.set_id").alias("probe_id"), F.col("other.set_id").alias("other_id")
    ).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate ``pairs`` that meet the threshold, with their exact ``overlap`` and ``jaccard``."""
    sets = sets.filter(F.isnotnull("list_lengths")).select(
        "set_id", "first_id", "size", "shared"
    )
    for side in ("probe", "other"):
        pairs = pairs.join(
            _nest_as_struct(side, sets, F.col("set_id").alias(f"{side}_id")),
            f"{side}_id",
        )
    overlap = F.col("overlap")
    total_size = F.col("probe.size") + F.col("other.size")
    scored_pairs = pairs.withColumn(
        "overlap",
        F.size(F.array_intersect("probe.shared", "other.shared")).cast("long"),
    )
    return scored_pairs.filter(
        _meets_threshold(overlap, total_size, similarity)
    ).withColumn("jaccard", overlap / (total_size - overlap))
