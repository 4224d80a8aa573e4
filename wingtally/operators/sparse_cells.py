"""Explode and parse wide, sparse records, in which about 90% of cells are a literal ``0``.

Spark's ``split`` allocates a string for every cell. Here each task scans the raw bytes for commas and
materializes only the nonzero cells, which takes about a third less time. When dense numeric records are
needed, only the nonzero cells are parsed and written into zero-filled arrays.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, trim, when

from wingtally.functions.lines import prune_line
from wingtally.layout import MISSING_MARKER
from wingtally.sources.lines import Header, Records

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a chunk's cell offsets to fit in the CPU cache.
_LINES_PER_CHUNK = 256

_CELL_SCHEMA = pa.schema({"col_pos": pa.int32(), "cell": pa.string()})
_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Maps each column type to the array column that holds it in the output of ``parse_typed_cells``.
ARRAY_COLUMN_BY_TYPE = {
    "int": "wholes",
    "bigint": "wholes",
    "double": "numbers",
    "string": "texts",
}


def explode_nonzero_cells(
    records: Records, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Return ``passthrough_cols``, ``col_pos`` and the trimmed ``cell`` for each cell that is not a literal 0."""
    width = records.header.width

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("line_text")
            for line_index, cells in _iter_nonzero_cells(batch["line_text"], width):
                yield pa.record_batch(
                    passthrough.take(line_index).columns + cells.columns,
                    passthrough.column_names + _CELL_SCHEMA.names,
                )

    lines = records.rows.select(*passthrough_cols, col("line_text").cast("binary"))
    schema = f"{lines.drop('line_text').schema.toDDL()}, col_pos int, cell string"
    return lines.mapInArrow(explode_batches, schema).withColumn("cell", trim("cell"))


def count_cell_values(records: Records) -> DataFrame:
    """Return partial counts ``n`` by ``col_pos`` and trimmed ``cell``, covering every cell of every record.

    Counts are aggregated per batch without a shuffle, so a value may appear in many rows. Each header
    position also gets an empty cell with a count of 0, so it is present even when there are no records.
    """
    width = records.header.width

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_batch_cells(batch["line_text"], width).to_batches()

    lines = records.rows.select(col("line_text").cast("binary"))
    positions = lines.sparkSession.range(0, width, 1, 1).selectExpr(
        "int(id) AS col_pos", "'' AS cell", "0L AS n"
    )
    return (
        lines.mapInArrow(count_per_batch, positions.schema.toNullable())
        .withColumn("cell", trim("cell"))
        .union(positions)
    )


def parse_numeric_cells(records: Records) -> DataFrame:
    """Parse each record into a ``numbers`` array, keyed by ``line_id``.

    Missing and invalid cells become null; ``n_unreadable`` counts only the invalid ones.
    """
    width = records.header.width

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line_ids, line_index, col_pos, cells in _iter_trimmed_cells(batches, width):
            values = _parse_numbers(cells)
            is_invalid = ~np.isfinite(values) & cells.is_valid().to_numpy(
                zero_copy_only=False
            )
            numbers = np.zeros((len(line_ids), width))
            numbers[line_index, col_pos] = values
            n_invalid = np.bincount(
                line_index[is_invalid], minlength=len(line_ids)
            ).astype(np.int32)
            list_array = _to_list_array(
                pa.array(numbers.ravel(), mask=~np.isfinite(numbers.ravel())),
                len(line_ids),
            )
            yield pa.record_batch(
                {"line_id": line_ids, "n_unreadable": n_invalid, "numbers": list_array}
            )

    lines = records.rows.select(
        col("line_id").cast("bigint"), col("line_text").cast("binary")
    )
    return lines.mapInArrow(
        parse, "line_id bigint, n_unreadable int, numbers array<double>"
    )


def parse_numeric_fields(header: Header, col_names: Sequence[str]) -> Column:
    """Parse the named fields of ``line_text`` into an array of doubles, or null if the line is not a record.

    Missing cells become null and invalid cells become NaN. Each distinct value is parsed once per batch.
    """
    pruned_line, field_indices = prune_line(
        col("line_text"), header.width, [header.position(name) for name in col_names]
    )

    @arrow_udf("array<double>")
    def parse(lines: pa.Array) -> pa.Array:
        cells = pc.split_pattern(lines.drop_null(), ",")
        encoded = cells.flatten().dictionary_encode()
        # Cells with non-ASCII bytes are invalid numbers and may not be valid UTF-8.
        is_ascii = pc.match_substring_regex(encoded.dictionary, r"\A[ -~]*\z")
        strings = pc.ascii_trim(
            pc.if_else(is_ascii, encoded.dictionary, None).cast(pa.string()), " "
        )
        is_missing = pc.is_in(strings, pa.array(["", MISSING_MARKER])).to_numpy(
            zero_copy_only=False
        )
        values = _parse_numbers(strings)
        distinct_values = pa.array(
            np.where(np.isfinite(values), values, np.nan), mask=is_missing
        )
        cell_indices = cells.offsets.to_numpy()[:-1, None] + np.array(
            field_indices, int
        )
        offsets = np.append(
            0, lines.is_valid().to_numpy(zero_copy_only=False).cumsum()
        ) * len(field_indices)
        field_values = distinct_values.take(encoded.indices.take(cell_indices.ravel()))
        return pa.ListArray.from_arrays(offsets, field_values, mask=lines.is_null())

    return parse(when(header.is_record(), pruned_line.cast("binary")))


def parse_typed_cells(
    records: Records, col_types: Sequence[str], fill_values: Sequence[str | None]
) -> DataFrame:
    """Parse each record into the typed arrays of ``ARRAY_COLUMN_BY_TYPE``, keyed by ``line_id``.

    ``gaps`` lists the positions imputed from ``fill_values``; missing cells without a fill value stay null.
    A cell that cannot be cast to its column's type fails the job.
    """
    width = records.header.width
    array_cols = np.array(
        [ARRAY_COLUMN_BY_TYPE[col_type] for col_type in col_types], str
    )
    arrow_types = {"wholes": pa.int64(), "numbers": pa.float64(), "texts": pa.string()}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fill_array = pa.array(fill_values, pa.string())
        for line_ids, line_index, col_pos, cells in _iter_trimmed_cells(batches, width):
            filled = pc.coalesce(cells, fill_array.take(col_pos))
            imputed_indices = np.flatnonzero(
                pc.and_(cells.is_null(), filled.is_valid())
            )
            offsets = np.searchsorted(
                line_index[imputed_indices], np.arange(len(line_ids) + 1)
            )
            columns = {
                "line_id": line_ids,
                "gaps": pa.ListArray.from_arrays(offsets, col_pos[imputed_indices]),
            }
            for name, arrow_type in arrow_types.items():
                col_mask = array_cols == name
                selected = np.flatnonzero(col_mask[col_pos])
                strings = pa.concat_arrays([pa.array(["0"]), filled.take(selected)])
                values = (
                    strings
                    if name == "texts"
                    else pc.ascii_ltrim(strings, "+").cast(arrow_type)
                )
                indices = np.zeros((len(line_ids), col_mask.sum()), np.int32)
                indices[
                    line_index[selected], col_mask.cumsum()[col_pos[selected]] - 1
                ] = np.arange(1, len(values))
                columns[name] = _to_list_array(
                    values.take(indices.ravel()), len(line_ids)
                )
            yield pa.record_batch(columns)

    lines = records.rows.select(
        col("line_id").cast("bigint"), col("line_text").cast("binary")
    )
    schema = "line_id bigint, gaps array<int>, wholes array<bigint>, numbers array<double>, texts array<string>"
    return lines.mapInArrow(parse, schema)


def _iter_trimmed_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    """Yield each chunk's line IDs and its nonzero cells' line indices, positions and trimmed text (null if missing)."""
    for batch in batches:
        for chunk_index, (line_index, cells) in enumerate(
            _iter_nonzero_cells(batch["line_text"], width)
        ):
            start = chunk_index * _LINES_PER_CHUNK
            trimmed = pc.ascii_trim(cells["cell"], " ")
            values = pc.if_else(
                pc.is_in(trimmed, pa.array(["", MISSING_MARKER])), None, trimmed
            )
            yield batch["line_id"].slice(
                start, _LINES_PER_CHUNK
            ), line_index - start, cells["col_pos"].to_numpy(), values


def _parse_numbers(cells: pa.Array) -> np.ndarray:
    """Parse trimmed cells as floats, returning NaN for non-numeric cells."""
    numeric_cells = pc.if_else(
        pc.match_substring_regex(cells, _NUMBER_PATTERN), cells, None
    )
    return (
        pc.ascii_ltrim(numeric_cells, "+")
        .cast(pa.float64())
        .to_numpy(zero_copy_only=False)
    )


def _to_list_array(values: pa.Array, n_lists: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(n_lists + 1) * (len(values) // n_lists), values
    )


def _iter_nonzero_cells(
    lines: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield the line indices and cells of each chunk, skipping cells that are a literal 0."""
    for chunk_start in range(0, len(lines) if width else 0, _LINES_PER_CHUNK):
        buffer = np.frombuffer(
            b",".join([*lines.slice(chunk_start, _LINES_PER_CHUNK).to_pylist(), b""]),
            np.uint8,
        )
        ends = np.flatnonzero(buffer == ord(","))
        starts = np.append(0, ends[:-1] + 1)
        nonzero = np.flatnonzero((buffer[starts] != ord("0")) | (ends - starts != 1))
        # These offsets split the buffer into alternating segments: a nonzero cell, then the bytes to skip.
        offsets = np.append(
            np.column_stack([starts[nonzero], ends[nonzero]]), buffer.size
        )
        segments = pa.LargeStringArray.from_buffers(
            2 * nonzero.size, pa.py_buffer(offsets), pa.py_buffer(buffer)
        )
        line_index, col_pos = np.divmod(nonzero, width)
        yield chunk_start + line_index, pa.record_batch(
            [col_pos, segments[::2]], _CELL_SCHEMA.names
        ).cast(_CELL_SCHEMA)


def _count_batch_cells(lines: pa.Array, width: int) -> pa.Table:
    cells = pa.Table.from_batches(
        [cells for _, cells in _iter_nonzero_cells(lines, width)], _CELL_SCHEMA
    )
    counts = cells.group_by(_CELL_SCHEMA.names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    n_zeros = len(lines) - np.bincount(cells["col_pos"], minlength=width)
    zero_counts = pa.table(
        [np.arange(width), ["0"] * width, n_zeros], counts.schema
    ).filter(n_zeros > 0)
    return pa.concat_tables([counts, zero_counts]).rename_columns({"count_all": "n"})
