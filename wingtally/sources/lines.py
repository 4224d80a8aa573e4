"""Read raw checklist files as a table of text lines and parse their header.

The input is too irregular for a CSV reader: headers may be missing or repeated, and lines may be
truncated or contain stray quotes. Reading raw lines first avoids silently dropping or shifting data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    rtrim,
    struct,
    trim,
    when,
    xxhash64,
)

from wingtally.dataflow import (
    lookup_join,
    with_exclusive_prefix_sum,
    create_small_df,
    ensure_parallelism,
    materialize,
)
from wingtally.functions.cells import normalize_name
from wingtally.functions.lines import (
    cell_count,
    is_header_line,
    keep_cells,
    extract_cells,
)
from wingtally.functions.values import literal_array
from wingtally.layout import HEADER_PREFIX
from wingtally.sources.tables import LINE_SCHEMA
from wingtally.storage import read_first_bytes

# Number of leading lines to search for the header before falling back to a full scan.
_HEADER_PROBE_LINES = 1000

_PARQUET_MAGIC = b"PAR1"


@dataclass(frozen=True)
class Header:
    """The column names of a line table. An empty header matches no lines, so it yields no records.

    Expressions built by this class read the ``line_text`` column. Header lines are detected by their first
    column name, unless ``set_apart`` indicates that they were already removed from the top of each file.
    """

    names: tuple[str, ...] = ()
    line_id: int | None = None
    set_apart: bool = False

    @property
    def width(self) -> int:
        return len(self.names)

    @property
    def text(self) -> str:
        return ",".join(self.names)

    @cached_property
    def _positions(self) -> dict[str, int]:
        return {
            normalize_name(name): position
            for position, name in reversed(list(enumerate(self.names)))
        }

    def position(self, name: str) -> int | None:
        """Return the position of the first column with this name, ignoring ASCII case."""
        return self._positions.get(normalize_name(name))

    def keep(self, positions: Sequence[int]) -> Header:
        return replace(
            self, names=tuple(self.names[position] for position in positions)
        )

    def column_names(self, reserved: Sequence[str] = ()) -> list[str]:
        """Return unique column names, suffixing empty, duplicate and reserved names with their position."""
        used_names = {"", *(name.lower() for name in reserved)}
        unique_names = []
        for position, name in enumerate(self.names):
            while name.lower() in used_names:
                name = f"{name}_{position}"
            used_names.add(name.lower())
            unique_names.append(name)
        return unique_names

    def is_header_line(self) -> Column:
        return lit(False) if self.set_apart else is_header_line(col("line_text"))

    def is_misfit(self) -> Column:
        """Return a predicate for malformed lines: non-header lines with the wrong number of cells."""
        return ~self.is_header_line() & (cell_count(col("line_text")) != self.width)

    def is_record(self) -> Column:
        """Return a predicate for valid records: non-header lines with as many cells as the header."""
        return ~self.is_header_line() & (cell_count(col("line_text")) == self.width)

    def cell(self, name: str) -> Column:
        """Return a record's trimmed value for a column, or an empty string if the column does not exist."""
        position = self.position(name)
        return trim(
            keep_cells(
                col("line_text"), self.width, [] if position is None else [position]
            )
        )

    def cells(self, names: Sequence[str]) -> Column:
        """Return an array of a record's raw values for the given columns."""
        return extract_cells(
            col("line_text"), self.width, [self.position(name) for name in names]
        )

    def name_at(self, position: Column) -> Column:
        return get(literal_array(self.names, "string"), position)


@dataclass(frozen=True)
class Records:
    """Valid data lines, each with exactly one cell per header column."""

    rows: DataFrame
    header: Header

    def rewrite(self, line_expr: Column) -> Records:
        """Replace ``line_text`` with an expression, which must preserve the cell count."""
        return replace(self, rows=self.rows.withColumn("line_text", line_expr))

    def keep(self, positions: Sequence[int]) -> Records:
        """Project the lines and header onto ``positions``, which must be in ascending order."""
        projected_line = keep_cells(col("line_text"), self.header.width, positions)
        return Records(
            self.rows.withColumn("line_text", projected_line),
            self.header.keep(positions),
        )

    def with_header_line(self) -> DataFrame:
        """Return ``line_id`` and ``line_text`` for the header, if present, and all records."""
        header_rows = (
            []
            if self.header.line_id is None
            else [(self.header.line_id, self.header.text)]
        )
        header_df = create_small_df(
            self.rows.sparkSession, header_rows, "line_id bigint, line_text string"
        )
        return header_df.unionByName(self.rows.select(*header_df.columns))


@dataclass(frozen=True)
class LineTable:
    """All input lines, valid or malformed, and their header. ``lines`` may be a streaming DataFrame."""

    lines: DataFrame
    header: Header

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> LineTable:
        return cls.of(read_lines(spark, path))

    @classmethod
    def of(cls, lines: DataFrame) -> LineTable:
        return cls(ensure_parallelism(lines, "line_id"), find_header(lines))

    @classmethod
    def read_headed(cls, spark: SparkSession, path: str) -> LineTable:
        """Like ``read``, but raise ``ValueError`` if the input is non-empty and has no header."""
        table = cls.read(spark, path)
        if not table.header.names and not table.lines.isEmpty():
            raise ValueError(
                f"{path} has no header line, which starts with {HEADER_PREFIX!r}; "
                "if each file's first line is its header, read it that way (--first-line-header)"
            )
        return table

    @classmethod
    def read_by_first_line(cls, spark: SparkSession, path: str) -> LineTable:
        """Read files, such as another job's output, using the first line as the header regardless of its content.

        Only LF and CRLF are treated as line endings. Raises ``ValueError`` if the files have different headers.
        """
        lines = read_lines(spark, path, line_end="\n")
        line = col("line_text")
        lines = lines.withColumn(
            "line_text",
            when(line.endswith("\r"), rtrim(line, lit("\r"))).otherwise(line),
        )
        header_ids = materialize(
            lines.groupBy("file_name")
            .agg(F.min("line_id").alias("line_id"))
            .select("line_id")
        )
        header_groups = lookup_join(lines, header_ids, "line_id", "left_semi").groupBy(
            "line_text"
        )
        headers = (
            header_groups.agg(F.min(struct("line_id", "file_name")).alias("first"))
            .orderBy("first")
            .take(2)
        )
        if len(headers) > 1:
            raise ValueError(
                f"{headers[1].first.file_name} opens with another line than {headers[0].first.file_name}"
            )
        header = (
            Header(
                tuple(headers[0].line_text.split(",")), headers[0].first.line_id, True
            )
            if headers
            else Header()
        )
        return cls(
            ensure_parallelism(
                lookup_join(lines, header_ids, "line_id", "left_anti"), "line_id"
            ),
            header,
        )

    def where(self, condition: Column) -> LineTable:
        return replace(self, lines=self.lines.where(condition))

    def records(self) -> Records:
        return Records(self.lines.where(self.header.is_record()), self.header)

    def misfits(self) -> DataFrame:
        return self.lines.where(self.header.is_misfit())


# An input path or an already loaded line table.
type Source = str | LineTable


def open_line_table(spark: SparkSession, source: Source) -> LineTable:
    return LineTable.read_headed(spark, source) if isinstance(source, str) else source


def find_header(lines: DataFrame) -> Header:
    """Return the header with the lowest ``line_id``, or an empty header if there is none.

    The header is almost always in the first few lines, where Parquet statistics on ``line_id`` avoid
    a full scan. The whole table is searched only as a fallback.
    """
    headers = lines.where(is_header_line(col("line_text"))).select(
        "line_id", "line_text"
    )
    for candidates in (headers.where(col("line_id") <= _HEADER_PROBE_LINES), headers):
        if header_row := candidates.orderBy("line_id").first():
            return Header(tuple(header_row.line_text.split(",")), header_row.line_id)
    return Header()


def is_line_table(spark: SparkSession, path: str) -> bool:
    """Return whether a path contains Parquet, based on its extension or the magic bytes of one of its files."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    files = spark.read.text(path).inputFiles()
    return (
        bool(files)
        and read_first_bytes(spark, files[0], len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
    )


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read lines from a Parquet line table or from a text file, directory or glob."""
    if is_line_table(spark, path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return read_text_lines(spark, path, line_end)


def read_text_lines(
    spark: SparkSession, path: str | list[str], line_end: str | None = None
) -> DataFrame:
    """Read text files as a line table, numbered from 1 by file path and then line order.

    The files are read once and materialized to compressed scratch storage, which pins the input splits.
    Line IDs are then derived from a prefix sum of per-split line counts, without shuffling the lines.
    """
    raw_df = spark.read.text(path, lineSep=line_end).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("line_text"),
        monotonically_increasing_id().alias("scan_no"),
    )
    scanned_df = materialize(raw_df)
    split_cols = ["file_name", "split_start"]
    split_stats = scanned_df.groupBy(*split_cols).agg(
        F.min("scan_no").alias("first_scan_no"), count("*").alias("n")
    )
    # Join on a hash instead of the file name so that a million splits fit within the broadcast limit.
    split_key = xxhash64(*split_cols).alias("split")
    offsets = with_exclusive_prefix_sum(
        split_stats, split_cols, col("n"), "lines_before"
    ).select(split_key, (col("lines_before") + 1 - col("first_scan_no")).alias("shift"))
    return lookup_join(
        scanned_df.select("*", split_key), materialize(offsets), "split"
    ).select(
        (col("scan_no") + col("shift")).alias("line_id"),
        "file_name",
        "received_at",
        "line_text",
    )
