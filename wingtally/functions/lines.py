"""Column expressions for comma-separated lines. Quoting is not supported, and trailing empty cells are preserved.

Splitting a line of a thousand cells allocates a thousand strings. These expressions locate
commas with ``substring_index`` instead, which is several times faster, and split only the
spans that contain the required cells.
"""

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    find_in_set,
    lit,
    octet_length,
    regexp_replace,
    repeat,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from wingtally.functions.values import literal_array
from wingtally.layout import HEADER_PREFIX, MISSING_MARKER, PRESENCE_MARKER

# Splitting this many unused cells costs about as much as locating one more span.
_MAX_SPAN_GAP = 8

# Locating this many spans costs about as much as splitting the whole line once.
_MAX_SPANS = 32


def is_header_line(line: Column) -> Column:
    return line.startswith(HEADER_PREFIX)


def cell_count(line: Column) -> Column:
    """Count cells in a single scan by appending a sentinel longer than any cell and finding its position."""
    sentinel = repeat(lit("#"), octet_length(line) + 1)
    return find_in_set(sentinel, concat_ws(",", line, sentinel)) - 1


def first_cell(line: Column) -> Column:
    return substring_index(line, ",", 1)


def cell_span(line: Column, width: int, span: range) -> Column:
    """Extract the substring for a span of cells in a ``width``-cell line, scanning as few commas as possible."""
    n_before, n_after = span.start, width - span.stop
    if len(span) > n_before + n_after:
        prefix_bytes = _cells_byte_length(line, n_before)
        suffix_bytes = _cells_byte_length(line, -n_after)
        return _byte_substring(
            line, prefix_bytes, octet_length(line) - prefix_bytes - suffix_bytes
        )
    if n_before <= n_after:
        return substring_index(substring_index(line, ",", span.stop), ",", -len(span))
    return substring_index(
        substring_index(line, ",", span.start - width), ",", len(span)
    )


def keep_cells(line: Column, width: int, positions: Iterable[int]) -> Column:
    """Reduce a ``width``-cell line to the cells at ``positions``."""
    spans = _covering_spans(positions)
    if len(spans) > _MAX_SPANS:
        return concat_ws(",", _select_elements(split(line, ","), chain(*spans)))
    return concat_ws(",", *[cell_span(line, width, span) for span in spans])


def extract_cells(line: Column, width: int, positions: Sequence[int | None]) -> Column:
    """Return an array of the cells at ``positions``, in that order. ``None`` maps to an empty cell."""
    pruned_line, indexes = prune_line(line, width, positions)
    return _select_elements(split(pruned_line, ","), indexes)


def prune_line(
    line: Column, width: int, positions: Sequence[int | None]
) -> tuple[Column, list[int]]:
    """Return a pruned line covering ``positions`` and their indexes in it. ``None`` maps to an empty cell."""
    required = [position for position in positions if position is not None]
    covered = list(chain(*_covering_spans(required, _MAX_SPAN_GAP)))
    index_by_position = {
        position: index for index, position in enumerate([None, *covered])
    }
    return concat(lit(","), keep_cells(line, width, covered)), [
        index_by_position[position] for position in positions
    ]


def replace_missing(line: Column, replacement: str) -> Column:
    """Replace every missing marker, including those embedded in longer values."""
    return replace(line, lit(MISSING_MARKER), lit(replacement))


def presence_to_one(line: Column) -> Column:
    """Replace each cell that equals the presence marker with 1, ignoring surrounding spaces."""
    delimited_line = concat(lit(","), line, lit(","))
    marker = lit(f",{PRESENCE_MARKER},")
    replacement = lit(",1,")
    # Adjacent markers share a comma, so two passes are needed. The slower regex runs only on
    # the rare lines with a space-padded marker.
    replaced_line = replace(
        replace(delimited_line, marker, replacement), marker, replacement
    )
    has_padded_marker = line.contains(f" {PRESENCE_MARKER}") | line.contains(
        f"{PRESENCE_MARKER} "
    )
    return (
        when(~line.contains(PRESENCE_MARKER), line)
        .when(
            has_padded_marker,
            regexp_replace(line, f"(?<![^,]) *{PRESENCE_MARKER} *(?![^,])", "1"),
        )
        .otherwise(_byte_substring(replaced_line, lit(1), octet_length(line)))
    )


def presence_prefix_to_one(line: Column) -> Column:
    """Replace the marker at the start of any cell but the first, so ``Xema`` becomes ``1ema``.

    Use only to reproduce files that were cleaned by plain text substitution.
    """
    return regexp_replace(line, f", ?{PRESENCE_MARKER}", ",1")


def _select_elements(array: Column, indexes: Iterable[int]) -> Column:
    index_array = literal_array(indexes, "int")
    # The outer transform binds the array to a variable, so it is computed once, not once per index.
    return transform(
        F.array(array),
        lambda elements: transform(index_array, lambda index: elements[index]),
    )[0]


def _cells_byte_length(line: Column, n_cells: int) -> Column:
    """Return the byte length of the first ``n_cells`` cells (the last if negative), including one comma per cell."""
    return octet_length(substring_index(line, ",", n_cells)) + 1 if n_cells else lit(0)


def _byte_substring(text: Column, offset: Column, length: Column) -> Column:
    """Extract a substring by byte offset, avoiding the scan that character offsets require."""
    return substring(text.cast("binary"), offset + 1, length).cast("string")


def _covering_spans(positions: Iterable[int], max_gap: int = 0) -> list[range]:
    """Return the fewest ranges that cover ``positions``, merging across gaps of at most ``max_gap`` positions."""
    spans: list[range] = []
    for position in sorted(set(positions)):
        start = (
            spans.pop().start
            if spans and position - spans[-1].stop <= max_gap
            else position
        )
        spans.append(range(start, position + 1))
    return spans
