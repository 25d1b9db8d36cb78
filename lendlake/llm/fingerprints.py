"""Document fingerprints from which the changed paragraphs of two versions can be recovered.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) over a text's
paragraph digests. Each digest is hashed to three cells, and each cell stores a count, the XOR of its
digests and the XOR of their checksums. Subtracting two tables cancels all common paragraphs. The
difference is decoded by peeling: a pure cell (one with a single digest) yields that digest, and removing
it from its other cells can make them pure too. If peeling stalls, both tables are rebuilt at four times
the width and decoding is retried.

All operations are row-level Spark expressions, with no Python UDFs and no shuffle. Tables are stored as
sparse arrays of non-empty cells, so a wide table costs no more than a narrow one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import ColumnOrName, as_column
from lendlake.llm.expressions import let, group_consecutive, text_or_empty

CELLS_PER_DIGEST = 3
# Cells per hash function. A fingerprint of this width can usually decode up to ten changes.
FINGERPRINT_WIDTH = 8
# Paragraph delimiter regex for each supported unit.
SPLIT_PATTERNS = {"line": r"\n", "sentence": r"\n| (?<=[.!?] )|(?<=[。！？])"}

_RETRY_WIDTHS = [FINGERPRINT_WIDTH * 4**retry for retry in range(16)]
_EMPTY_DIGESTS_SQL = "CAST(array() AS array<bigint>)"


def split_paragraphs(text: ColumnOrName = "text", unit: str = "line") -> Column:
    """Split a text into trimmed, non-blank paragraphs. Null text yields an empty array.

    ``unit`` is ``line`` or ``sentence``, which also splits each line into sentences. Use ``sentence`` for
    extracted text that has lost its line breaks, where a single edit would otherwise mark it all as changed.
    """
    if unit not in SPLIT_PATTERNS:
        raise ValueError(f"unit must be one of {tuple(SPLIT_PATTERNS)}, not {unit!r}")
    paragraphs = F.split(text_or_empty(text), SPLIT_PATTERNS[unit])
    return F.array_remove(
        F.transform(paragraphs, lambda paragraph: F.trim(paragraph, F.lit(" \t\r"))), ""
    )


def paragraph_digests(text: ColumnOrName = "text", unit: str = "line") -> Column:
    """Return the distinct ``xxhash64`` digests of a text's paragraphs."""
    return F.array_distinct(
        F.transform(
            split_paragraphs(text, unit), lambda paragraph: F.xxhash64(paragraph)
        )
    )


def sketch(text: ColumnOrName = "text", unit: str = "line") -> Column:
    """Return a struct of the text's ``fingerprint`` and the ``digests`` needed to build wider tables.

    The fingerprint serializes at most 24 cells in hexadecimal as ``[place:tally:digests:checks ...]``
    (cell index, count, digest XOR, checksum XOR). Paragraph order and duplicates do not affect it.
    """

    def serialize_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":",
            *[F.hex(cell[name]) for name in ("place", "tally", "digests", "checks")],
        )

    def build_sketch(digests: Column) -> Column:
        cells = _sum_cell_updates(
            _build_cell_updates(digests, 1, F.lit(FINGERPRINT_WIDTH))
        )
        fingerprint = F.concat(
            F.lit("["),
            F.array_join(F.transform(cells, serialize_cell), " "),
            F.lit("]"),
        )
        return F.struct(fingerprint.alias("fingerprint"), digests.alias("digests"))

    return let(paragraph_digests(text, unit), build_sketch)


def diff_sketches(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Diff two ``sketch`` structs into ``removed`` and ``added`` digests, the decoding ``width`` and ``likeness``.

    ``likeness`` is the Jaccard similarity of the two paragraph sets, or 1 if both are empty.
    The first attempt uses only the fingerprints. If a sketch's ``digests`` are null (e.g. only its
    fingerprint was stored), no retry is possible, and a difference too large to decode returns null.
    """

    def diff_pair(pair: Column) -> Column:
        old, new = pair["old"], pair["new"]

        def try_decode(result: Column, width: Column) -> Column:
            stored = F.concat(
                pair["old_cells"], _parse_fingerprint(new["fingerprint"], -1)
            )
            rebuilt = F.concat(
                _build_cell_updates(old["digests"], 1, width),
                _build_cell_updates(new["digests"], -1, width),
            )
            difference = _sum_cell_updates(
                F.when(width == FINGERPRINT_WIDTH, stored).otherwise(rebuilt)
            )
            return F.coalesce(
                result, let(difference, lambda cells: _peel_cells(cells, width))
            )

        def add_similarity(result: Column) -> Column:
            n_old = (
                F.aggregate(
                    pair["old_cells"]["tally"], F.lit(0.0), lambda acc, n: acc + n
                )
                / CELLS_PER_DIGEST
            )
            n_common = n_old - F.size(result["removed"])
            n_union = n_old + F.size(result["added"])
            return result.withField(
                "likeness", F.when(n_union > 0, n_common / n_union).otherwise(1.0)
            )

        null_result = F.lit(None).cast(
            "struct<removed: array<bigint>, added: array<bigint>, width: bigint>"
        )
        return F.aggregate(
            F.lit(_RETRY_WIDTHS), null_result, try_decode, add_similarity
        )

    old, new = as_column(old), as_column(new)
    return let(
        F.struct(
            old.alias("old"),
            new.alias("new"),
            _parse_fingerprint(old["fingerprint"], 1).alias("old_cells"),
        ),
        diff_pair,
    )


def with_fingerprints(docs: DataFrame, unit: str = "line") -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from the full ``text``.

    Null, empty and blank texts have the fingerprint ``[]``. Rows are processed independently, so ids
    may be null or duplicated. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("fingerprint", sketch("text", unit)["fingerprint"])


def with_changes(
    versions: DataFrame, old_text: str, new_text: str, unit: str = "line"
) -> DataFrame:
    """Add or replace a ``changes`` column with the ``diff_sketches`` result for two full-text columns.

    Null text is treated as empty. Other columns are preserved, and empty input returns an empty DataFrame.
    """
    sketched = versions.withColumn(
        "changes", F.array(sketch(old_text, unit), sketch(new_text, unit))
    )
    return sketched.withColumn(
        "changes", diff_sketches(F.col("changes")[0], F.col("changes")[1])
    )


def _make_cell(
    index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    fields = {
        "place": index,
        "tally": count,
        "digests": digest_xor,
        "checks": checksum_xor,
    }
    return F.struct(*[value.cast("long").alias(name) for name, value in fields.items()])


def _build_cell_updates(digests: Column, sign: int, width: Column) -> Column:
    """Build the cell updates that insert (``sign`` 1) or delete (-1) each digest, one in each of the three subtables."""

    def build_digest_updates(digest: Column) -> Column:
        indices = [
            subtable * width + F.pmod(F.xxhash64(digest, F.lit(subtable)), width)
            for subtable in range(CELLS_PER_DIGEST)
        ]
        return F.array(
            *[
                _make_cell(index, F.lit(sign), digest, F.xxhash64(digest))
                for index in indices
            ]
        )

    return F.flatten(F.transform(digests, build_digest_updates))


def _sum_cell_updates(updates: Column) -> Column:
    """Aggregate updates by cell index and return the non-empty cells in index order."""

    def apply_update(acc: Column, update: Column) -> Column:
        digest_xor, checksum_xor = (
            acc[name].bitwiseXOR(update[name]) for name in ("digests", "checks")
        )
        return _make_cell(
            update["place"], acc["tally"] + update["tally"], digest_xor, checksum_xor
        )

    empty_cell = _make_cell(*[F.lit(0)] * 4)
    updates_by_index = group_consecutive(
        F.sort_array(updates), lambda update: update["place"]
    )
    cells = F.transform(
        updates_by_index, lambda group: F.aggregate(group, empty_cell, apply_update)
    )
    return F.filter(
        cells,
        lambda cell: (cell["tally"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )


def _parse_fingerprint(fingerprint: Column, sign: int) -> Column:
    def parse_cell(fields: Column) -> Column:
        index, count, digest_xor, checksum_xor = (
            F.conv(fields[i], 16, -10).cast("long") for i in range(4)
        )
        return _make_cell(index, count * sign, digest_xor, checksum_xor)

    serialized_cells = F.filter(
        F.split(F.trim(fingerprint, F.lit("[]")), " "), lambda cell: cell != ""
    )
    return F.transform(
        F.transform(serialized_cells, lambda cell: F.split(cell, ":")), parse_cell
    )


def _peel_cells(cells: Column, width: Column) -> Column:
    """Decode a table difference into sorted ``removed`` and ``added`` digests, or null if peeling stalls."""

    def make_state(
        cells: Column, removed: Column, added: Column, is_active: bool
    ) -> Column:
        peeled = removed.alias("removed"), added.alias("added")
        return F.struct(cells.alias("cells"), *peeled, F.lit(is_active).alias("going"))

    def find_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["tally"] == sign)
            & (cell["checks"] == F.xxhash64(cell["digests"])),
        )
        return F.array_distinct(pure_cells["digests"])

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            remaining = _sum_cell_updates(
                F.concat(
                    state["cells"],
                    _build_cell_updates(digests[0], -1, width),
                    _build_cell_updates(digests[1], 1, width),
                )
            )
            next_state = make_state(
                remaining,
                F.concat(state["removed"], digests[0]),
                F.concat(state["added"], digests[1]),
                True,
            )
            return F.when(F.size(F.flatten(digests)) > 0, next_state).otherwise(
                state.withField("going", F.lit(False))
            )

        pure_digests = F.array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        return F.when(state["going"], let(pure_digests, remove_digests)).otherwise(
            state
        )

    def finalize(state: Column) -> Column:
        changed = [
            F.sort_array(state[name]).alias(name) for name in ("removed", "added")
        ]
        return F.when(
            F.size(state["cells"]) == 0, F.struct(*changed, width.alias("width"))
        )

    # Each iteration empties at least one cell, so one iteration per cell is always enough.
    return F.aggregate(
        cells,
        make_state(cells, F.expr(_EMPTY_DIGESTS_SQL), F.expr(_EMPTY_DIGESTS_SQL), True),
        peel_once,
        finalize,
    )
