"""Compare column expressions with plain Python on all short strings of the relevant characters."""

import re
from itertools import product
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_append, col, lit

from tests.datasets import MISSING_CELLS, INVALID_CELLS, SPECIAL_CELLS, NUMERIC_CELLS
from tests.support import parse_number, collect_rows
from wingtally.dataflow import create_small_df
from wingtally.functions.cells import to_number
from wingtally.functions.event_ids import format_event_id, parse_event_id
from wingtally.functions.labels import decode_index, label_of_cell, label_of_count
from wingtally.functions.lines import (
    cell_count,
    keep_cells,
    extract_cells,
    presence_prefix_to_one,
    presence_to_one,
)


def apply(spark, expression, values, col_type="string") -> list:
    df = create_small_df(spark, [(value,) for value in values], f"value {col_type}")
    return [result for (result,) in collect_rows(df.select(expression(col("value"))))]


def generate_all_strings(characters: str, max_length: int) -> list[str]:
    return [
        "".join(text)
        for length in range(max_length + 1)
        for text in product(characters, repeat=length)
    ]


def test_to_number_parses_only_plain_numeric_strings(spark):
    texts = [
        *generate_all_strings("09.e+- d", 5),
        *NUMERIC_CELLS,
        *MISSING_CELLS,
        *INVALID_CELLS,
        *SPECIAL_CELLS,
        "1\n",
        "9" * 400,
        "0." + "0" * 400 + "1",
    ]
    assert apply(spark, to_number, texts) == [parse_number(text) for text in texts]


def test_cell_count_is_independent_of_cell_contents(spark):
    lines = generate_all_strings(",#é ", 6)
    assert apply(spark, cell_count, lines) == [line.count(",") + 1 for line in lines]


def test_presence_to_one_replaces_only_whole_cell_markers(spark):
    lines = generate_all_strings(",Xé ", 7)
    expected = [
        ",".join("1" if cell.strip(" ") == "X" else cell for cell in line.split(","))
        for line in lines
    ]
    assert apply(spark, presence_to_one, lines) == expected


def test_presence_prefix_to_one_matches_string_replacement(spark):
    lines = generate_all_strings(",Xa ", 6)
    expected = [line.replace(", X", ",1").replace(",X", ",1") for line in lines]
    assert apply(spark, presence_prefix_to_one, lines) == expected


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_extract_and_keep_cells_support_arbitrary_positions(spark, data):
    width = data.draw(st.integers(1, 30))
    record_strategy = st.lists(
        st.text("0é🐦 ", max_size=2), min_size=width, max_size=width
    )
    records = data.draw(st.lists(record_strategy, min_size=1, max_size=5))
    extract_positions = data.draw(
        st.lists(st.none() | st.integers(0, width - 1), max_size=8)
    )
    drop_positions = data.draw(st.sets(st.integers(0, width - 1)))
    keep_positions = [
        position for position in range(width) if position not in drop_positions
    ]

    def extract_and_keep(line):
        return array_append(
            extract_cells(line, width, extract_positions),
            keep_cells(line, width, keep_positions),
        )

    assert apply(spark, extract_and_keep, map(",".join, records)) == [
        [
            *("" if i is None else cells[i] for i in extract_positions),
            ",".join(cells[i] for i in keep_positions),
        ]
        for cells in records
    ]


def test_keep_cells_supports_hundreds_of_non_adjacent_positions(spark):
    cells = [str(position) if position % 7 else "" for position in range(1000)]
    [result] = apply(
        spark, lambda line: keep_cells(line, 1000, range(0, 1000, 3)), [",".join(cells)]
    )
    assert result == ",".join(cells[::3])


def test_label_of_count(spark):
    counts = [None, nan, -inf, -1.0, 0.0, 0.999, 1.0, 2.5, inf]
    assert apply(spark, label_of_count, counts, "double") == [
        None,
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_label_of_cell(spark):
    cells = ["X", "3", "1e0", "?", "0.5", "-2", "x", "many", "", "NaN"]
    assert apply(spark, label_of_cell, cells) == [
        1,
        1,
        1,
        0,
        0,
        0,
        None,
        None,
        None,
        None,
    ]


def test_decode_index_returns_null_for_invalid_indexes(spark):
    indexes = [0.0, -0.0, 1.0, 2.0, -1.0, 0.5, nan, inf, None]
    decoded = apply(
        spark, lambda index: decode_index(index, lit([1, 0])), indexes, "double"
    )
    assert decoded == [1, 1, 0, *6 * [None]]


@pytest.mark.parametrize(
    "event_id",
    ["S1", "S4294967296", "S9223372036854775807", "S007", "S-1", "S1\n", "S"],
)
def test_only_canonical_event_ids_round_trip(spark, event_id):
    [round_tripped] = apply(
        spark, lambda text: format_event_id(parse_event_id(text)), [event_id]
    )
    assert (round_tripped == event_id) == bool(re.fullmatch("S[1-9][0-9]*", event_id))
