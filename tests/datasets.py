"""Small sets of tables. All values are made up for the tests, and many are deliberately corrupt."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wingtally.layout import COVARIATE_TYPES
from wingtally.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "array<int>": pa.list_(pa.int32()),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The last microsecond of a UTC day, week, month, quarter and year.
YEAR_END = datetime(2023, 12, 31, 23, 59, 59, 999_999, UTC)

INSTANTS = [
    YEAR_END + timedelta(days=days, microseconds=tick)
    for days in (-7, 0, 91)
    for tick in (0, 1)
]

EVENT_IDS = [
    *(
        None,
        "",
        "S",
        "S1",
        "S1",
        "s1",
        " S1",
        "S1 ",
        "S01",
        "S0",
        "S-1",
        "S+1",
        "S1-b",
        "S1\n",
        "S１",
        "🐦7",
    ),
    *("S4294967296", "S9223372036854775807", "S9223372036854775808", 'S"2', "#S3"),
]

NUMBERS = [
    "0",
    "-0",
    "00",
    "1",
    " 7 ",
    "+5",
    "-3",
    "1.",
    ".5",
    "0.999",
    "1.0",
    "1e2",
    "2.5E-3",
    "1e-999",
]
GAPS = ["", " ", "?", " ? "]
JUNK = [
    "x",
    "many",
    "7d",
    "NaN",
    "Infinity",
    "1e999",
    "0x1F",
    "１２",
    "1 2",
    "\t1",
    "1 ",
    ".",
    "-",
    "1e",
    "Xa",
]
MARKED = [
    "X",
    " X",
    "X  ",
    "1?",
    "??",
    "?.5",
    'a"b',
    '"',
    "é沼🐦",
    "back\\slash",
    "a\rb",
    "\0",
]

# Cells from which a column draws its values, one list for each way its type can turn out.
_COLUMN_KINDS = [
    ["0"],
    GAPS,
    ["0", "1", *GAPS],
    ["0", "0", "0", "0", "0", "1", "?"],
    ["X", " X", ""],
    ["2147483647", "-2147483648", "?"],
    ["2147483648", "1", ""],
    [
        "9223372036854775807",
        "-9223372036854775808",
        "-9223372036854775808",
        "-9223372036854775808",
        "?",
    ],
    ["9223372036854775808", "1", "?"],
    NUMBERS + GAPS,
    NUMBERS + GAPS + JUNK + MARKED,
]

NAMES = [
    *(
        "ELEV_GT: continuous.",
        "",
        "  ",
        " latitude : continuous. ",
        "Agelaius_phoeniceus: continuous.",
    ),
    *(
        "elev_gt: discrete.",
        "BCR",
        "CAUS_SNOW: ordered: 0 to 9.",
        "POND: deep..",
        "pond:.",
        ": nameless.",
    ),
    *(
        "LONGİTUDE: continuous.",
        "ELEV_NED:",
        "AGELAIUS_PHOENICEUS",
        "\tPOP00_SQMI: continuous.",
    ),
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to the folder. Tables not given are empty, and fields not given are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(path: Path, name: str, rows: list[dict]) -> str:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[kind]) for column, kind in fields])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def as_lines(files: dict[str, list[str]], first_id: int = 1) -> list[dict]:
    texts = [(file_name, text) for file_name, lines in files.items() for text in lines]
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "received_at": YEAR_END,
            "line_text": text,
        }
        for line_id, (file_name, text) in enumerate(texts, first_id)
    ]


def write_text_files(folder: Path, lines: list[dict]) -> str:
    """Write the rows of a line table as the text files that they stand for."""
    folder.mkdir()
    for line in lines:
        with open(
            folder / line.get("file_name", "names"), "a", encoding="utf-8"
        ) as file:
            print(line["line_text"], file=file)
    return str(folder)


def as_names(lines: list[str]) -> list[dict]:
    return [
        {"line_id": line_id, "line_text": text} for line_id, text in enumerate(lines, 1)
    ]


def _delivery(rng: random.Random, names: list[str], first_id: int) -> list[dict]:
    """Files with and without their header, with lines of every wrong shape, in shuffled order."""
    kinds = {
        "sampling_event_id": [
            text for text in EVENT_IDS if text is not None and "\n" not in text
        ],
        "agelaius_phoeniceus": 3 * NUMBERS + GAPS + 3 * MARKED[:3] + JUNK[:4],
        **dict.fromkeys(
            ["elev_gt", "latitude", "bcr", "longitude"],
            12 * (NUMBERS + GAPS) + JUNK + MARKED,
        ),
    }
    columns = [
        kinds.get(name.lower(), _COLUMN_KINDS[at % len(_COLUMN_KINDS)])
        for at, name in enumerate(names)
    ]
    records = [",".join(rng.choice(column) for column in columns) for _ in range(60)]
    header = ",".join(names)
    files = {
        "headless.csv": records[:10] + records[:2],
        "first.csv": [
            header,
            *records[10:40],
            "",
            "  ",
            "\t",
            ",",
            records[0] + ",",
            records[0].rpartition(",")[0],
        ],
        "outdated.csv": [header + "_OLD", *records[40:50], header.rpartition(",")[0]],
        "late_header.csv": [records[50], header, *records[51:]],
        "broken.csv": ["S9"],
    }
    lines = as_lines(files, first_id)
    return rng.sample(lines, len(lines))


def _checklists(rng: random.Random, n_rows: int) -> list[dict]:
    def covariate(name: str, kind: str):
        if name in ("bcr", "elev_ned"):
            return None
        return rng.choice(
            [None, 0, 0, 1, 2]
            if kind == "int"
            else [None, nan, inf, -inf, -0.0, 0.5, rng.random(), 9.0]
        )

    return [
        {
            "row_id": 3 * row_no - 5,
            "sampling_event_id": rng.choice(EVENT_IDS),
            "loc_id": rng.choice([None, "", "L1", "L1", "l1", "L2", "L3", "L4"]),
            "observed_at": rng.choice(
                [None, datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC), *INSTANTS]
            ),
            "received_at": rng.choice(INSTANTS),
            "state_province": rng.choice([None, "North", "north", "North "]),
            "remarks": rng.choice(
                [None, "", " ", "?", 'say "hi", then\nleave\r\n', "back\\slash\t"]
            ),
            "agelaius_phoeniceus": rng.choice(
                [None, nan, inf, -inf, -1.0, 0.0, 0.999, 1.0, 1.0, 2.0, 2.5, 1e300]
            ),
            **{name: covariate(name, kind) for name, kind in COVARIATE_TYPES.items()},
            "elev_gt": rng.choice([None, -(2**31), 2**31 - 1, 2**31 - 1, 5]),
        }
        for row_no in range(n_rows)
    ]


def _forest() -> list[dict]:
    nodes = [
        (0, 1, "Latitude", 0.5, 0.5),
        (0, 2, "ELEV_GT", 0.0, 0.25),
        (0, 3, "LONGITUDE", 1.0, 0.75),
        (0, 4, None, None, 0.0),
        (0, 5, None, None, nan),
        (0, 6, "no_such_column", 1.0, 1.0),
        (0, 12, None, None, 0.0),
        (0, 2, None, None, 0.875),
        (-1, 1, "LATITUDE", inf, 0.5),
        (-1, 2, None, None, 1.0),
        (2, 2, None, None, 1.0),
        (3, 1, "BCR", 0.0, inf),
        (3, 1, "LATITUDE", 0.0, 0.5),
        (3, 3, "LATITUDE", None, 1.0),
        (3, 0, "LATITUDE", 0.0, 0.0),
        *[(4, 2**level - 1, "POP00_SQMI", -1.0, level / 64) for level in range(1, 32)],
    ]
    fields = (
        "node_id",
        "tree_no",
        "node_no",
        "feature_name",
        "threshold",
        "seen_share",
    )
    return [dict(zip(fields, (node_id, *node))) for node_id, node in enumerate(nodes)][
        ::-1
    ]


def _log(rng: random.Random) -> list[dict]:
    indexes = 8 * [0.0, 1.0] + [None, nan, inf, -0.0, -1.0, 0.5, 2.0, 3.0, 1e300]
    probabilities = [
        None,
        nan,
        inf,
        -0.5,
        -0.0,
        0.0,
        1e-300,
        0.07,
        0.1 + 0.2,
        0.29,
        0.3,
        0.5,
        0.505,
        0.58,
        1.0,
        1e300,
    ]
    entries = [
        {
            "entry_id": entry_id,
            "run_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 99]),
            "sampling_event_id": rng.choice(EVENT_IDS),
            "loc_id": rng.choice([None, "L1", "L1", "l1", "L2"]),
            "scored_at": rng.choice([None, *INSTANTS]),
            "logged_at": rng.choice(INSTANTS[:4]),
            "label": rng.choice(indexes),
            "prediction": rng.choice(indexes),
            "probability": rng.choice(probabilities),
        }
        for entry_id in range(400)
    ]
    one_class = {
        "entry_id": 400,
        "run_id": 6,
        "label": 0.0,
        "prediction": 0.0,
        "probability": 0.5,
    }
    no_pair = {"entry_id": 401, "run_id": 7}
    return (
        entries
        + entries[::9]
        + [entry | {"logged_at": YEAR_END} for entry in (one_class, no_pair)]
    )


def _runs() -> list[dict]:
    runs = [
        (1, "tuning", 10, 0, [0, 1]),
        (2, "tuning", 10, 0, [1, 0]),
        (3, "tuning", 15, 1, [0, None, 1]),
        (4, "tuning", None, 1, None),
        (5, "Tuning", 20, 0, []),
        (6, "Tuning", 30, None, [0, 1]),
        (7, "other", 5, 0, [0, 1]),
        (8, "other", 5, 1, [0, 1]),
    ]
    fields = ("run_id", "study", "max_depth", "fold", "class_values")
    return [dict(zip(fields, run), model_kind="forest") for run in runs]


def awkward() -> dict[str, list[dict]]:
    """Every kind of dirt at once, in files as wide as the real ones. Seen is the commoner label."""
    rng = random.Random(7)
    wide = [
        "SAMPLING_EVENT_ID",
        "LOC_ID",
        "latitude",
        "LONGITUDE",
        *(f"Xc{at}?" for at in range(4, 1024)),
    ]
    wide[26], wide[953], wide[958], wide[1019], wide[1020] = (
        "AGELAIUS_phoeniceus",
        wide[0],
        "ELEV_GT",
        "ELEV_GT",
        "X",
    )
    extract = [
        *wide[:4],
        "Agelaius_phoeniceus",
        "ELEV_GT",
        "",
        "line_id",
        "a.b",
        "`c` d",
        "LATITUDE",
        *wide[4:15],
    ]
    return {
        "labeled_lines": _delivery(rng, wide, first_id=-20),
        "unlabeled_lines": _delivery(rng, wide, first_id=10**12),
        "extract_lines": _delivery(rng, extract, first_id=995),
        "feature_names": as_names(NAMES)[::-1],
        "checklists": _checklists(rng, 120),
        "new_checklists": _checklists(rng, 60),
        "forest_nodes": _forest(),
        "prediction_log": _log(rng),
        "model_runs": _runs(),
    }


def narrow() -> dict[str, list[dict]]:
    """Files too narrow for the usual positions, one labeled checklist, and a forest without a root."""
    rng = random.Random(8)
    return awkward() | {
        "labeled_lines": _delivery(
            rng, ["SAMPLING_EVENT_ID", "ELEV_GT", "Agelaius_phoeniceus"], 1
        ),
        "unlabeled_lines": _delivery(rng, ["SAMPLING_EVENT_ID", "BCR"], 1),
        "extract_lines": as_lines({"only_header.csv": ["SAMPLING_EVENT_ID,LATITUDE"]}),
        "checklists": [_checklists(rng, 1)[0] | {"agelaius_phoeniceus": 3.0}],
        "forest_nodes": [node for node in _forest() if node["node_no"] != 1],
        "model_runs": [],
    }


def featureless() -> dict[str, list[dict]]:
    """A names file that names no covariate, and an unlabeled file and an extract without any header."""
    headless = as_lines({"headless.csv": ["S1,L1,2", "", "S2,L1,X"]})
    return awkward() | {
        "feature_names": as_names(["POND: deep."]),
        "unlabeled_lines": headless,
        "extract_lines": headless,
    }


LEARNABLE_FEATURES = ("elev_gt", "latitude", "bcr", "longitude", "elev_ned")
LEARNABLE_SPECIES = [*(f"Species_{at}" for at in range(19, 26)), "Agelaius_phoeniceus"]


def _learnable_checklists(rng: random.Random, n_rows: int) -> list[dict]:
    def checklist(row_id: int) -> dict:
        latitude = round(rng.random(), 2)
        is_seen = (latitude > 0.3) == (rng.random() > 0.04)
        return {
            "row_id": row_id,
            "sampling_event_id": (
                rng.choice(EVENT_IDS) if row_id % 10 == 0 else f"S{row_id}"
            ),
            "loc_id": rng.choice(
                [None, "L0", "L0", *(f"L{rng.randrange(60)}" for _ in range(3))]
            ),
            "received_at": YEAR_END,
            "agelaius_phoeniceus": rng.choice(
                [None, *5 * ([1.0, 7.0, inf] if is_seen else [0.0, -2.0, nan])]
            ),
            "latitude": latitude,
            "longitude": 2 * latitude,
            "elev_gt": rng.choice([None, 0, 1, 2]),
            "elev_ned": rng.choice([None, nan, -inf, 1.5, 4.0]),
        }

    return [checklist(row_id) for row_id in range(n_rows)]


def _learnable_lines(
    rng: random.Random, n_rows: int, seen: list[str], not_seen: list[str]
) -> list[dict]:
    names = [
        "SAMPLING_EVENT_ID",
        "LOC_ID",
        "LATITUDE",
        "LONGITUDE",
        "ELEV_GT",
        *(f"C{at}" for at in range(5, 19)),
    ]

    def record(row: dict) -> str:
        is_seen = [
            row["latitude"] > south
            for south in (0.5, 2.0, 0.4, 0.6, 0.9, 0.7, 0.7, 0.3)
        ]
        is_seen[-1] ^= rng.random() < 0.04
        elevation = rng.choice(10 * ["0", " 1", "?", ""] + ["7d"])
        cells = [
            f"S0{row['row_id']}",
            "L1",
            row["latitude"],
            row["longitude"],
            elevation,
            *14 * [0],
        ]
        return ",".join(
            map(
                str,
                cells
                + [rng.choice(seen if flag else not_seen) for flag in is_seen]
                + ['say "hi'],
            )
        )

    header = ",".join([*names, *LEARNABLE_SPECIES, "REMARKS"])
    records = [record(row) for row in _learnable_checklists(rng, n_rows)]
    return as_lines(
        {"a.csv": [header, *records[::2], "", "S9,cut short"], "b.csv": records[1::2]}
    )


def learnable() -> dict[str, list[dict]]:
    """Dirty tables with a plain rule: the target is seen north of latitude 0.3, but for 4% of the rows.

    Seen is thus the commoner label. Of the features, one is constant and two are collinear.
    """
    rng = random.Random(9)
    return {
        "labeled_lines": _learnable_lines(
            rng, 900, 8 * ["X", " X", "1", "1.0", "12"] + ["many"], ["0", "0", "?"]
        ),
        "unlabeled_lines": _learnable_lines(rng, 200, ["?"], ["?"]),
        "extract_lines": _learnable_lines(rng, 2500, 20 * ["1"] + ["2"], ["0", "?"]),
        "feature_names": as_names(
            [
                f"{name}: continuous."
                for name in ("Agelaius_phoeniceus", *LEARNABLE_FEATURES)
            ]
        ),
        "checklists": _learnable_checklists(rng, 1200),
        "new_checklists": _learnable_checklists(rng, 200),
    }


def always_seen() -> dict[str, list[dict]]:
    """Checklists that all have the same label."""
    tables = awkward()
    return tables | {
        "checklists": [
            row | {"agelaius_phoeniceus": 2.0} for row in tables["checklists"]
        ]
    }


def empty() -> dict[str, list[dict]]:
    return {}


BUILDERS = {
    build.__name__: build
    for build in (awkward, narrow, featureless, learnable, always_seen, empty)
}
