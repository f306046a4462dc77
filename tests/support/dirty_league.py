"""Generate a small league dataset in which almost every row is an edge case.

All names and malformed text are synthetic. IDs are drawn from narrow ranges to produce
duplicate keys, keys reassigned between players and orphaned foreign keys.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from random import Random

from pitchledger.schema import (
    MATCHES,
    MONEY,
    PLAYERS,
    STATS,
    TABLES,
    TEAMS,
    TRANSFERS,
    Field,
)

_STORED_ROWS = {TEAMS: 8, PLAYERS: 50, MATCHES: 60, STATS: 300, TRANSFERS: 80}
_PARENTS = {"team_id": TEAMS, "player_id": PLAYERS, "match_id": MATCHES}

_TEXTS = [
    *(
        "France",
        "France",
        "Italy",
        "Italy",
        "france",
        "France ",
        "Frances",
        "Ítaly",
        "It😀ly",
    ),
    *(
        "",
        " ",
        "NA",
        " NA",
        'say "hi", then',
        "back\\slash\\",
        "\nboth ends\n",
        "cr\r\nlf\r",
        '"',
    ),
]
_VALUES = {
    "string": _TEXTS,
    "int": [0, 0, 0, 1, 1, 2, 2, 3, 90, 300, -1, -10, 2**31 - 1, -(2**31)],
    "date": [
        *(date(2000, 1, 8), date(2000, 2, 29), date(1995, 1, 8), date(2018, 11, 4)),
        *(date(2024, 6, 30), date(2024, 7, 1), date(2025, 12, 31)),
        *(date(1, 1, 1), date(9999, 12, 31)),
    ],
    MONEY: [
        Decimal(text)
        for text in ("0", "0.01", "900", "900", "-5", "9999999999999999.99")
    ],
}
_READABLE = {
    "string": _TEXTS,
    "int": [
        "0",
        "1",
        "2",
        "2.0",
        " 3 ",
        "3.000",
        "-0",
        "007",
        "-10",
        "2147483647",
        "NULL",
        "nan",
    ],
    "date": [
        "2000-01-08",
        "2000/01/08",
        "01/08/2000",
        " 02/29/2000 ",
        "1582-10-10",
        "",
        "#N/A",
    ],
    MONEY: [
        "0",
        "900",
        "900.00",
        "900.0000",
        " 0.5",
        "-1.25",
        "9999999999999999.99",
        "None",
    ],
}
_UNREADABLE = {
    "string": _TEXTS,
    "int": [
        "1.5",
        "2147483648",
        "+1",
        "1e2",
        "3.",
        ".0",
        "\t3",
        "3\n",
        "٣",
        " ",
        " NA",
        "--1",
    ],
    "date": [
        "2023-02-30",
        "31/12/2001",
        "0000-01-01",
        "2000-1-8",
        "2000-01-08T00",
        "2000-01/08",
    ],
    MONEY: ["10.005", "10000000000000000", "1,250", "5.", "1e3", "free"],
}

# Delivery 3 has unparseable fields, 7 has no lines, and 5 and 12 have no marker.
_MARKERS = [
    (9, datetime(2024, 12, 1, 23, 59, 59, 999999)),
    (-1, datetime(2018, 11, 4, 0, 30)),
    (3, datetime(2024, 10, 28, 6, 0, 7, 250000)),
    (3, datetime(2024, 10, 28, 6, 0, 7, 250000)),
    (7, datetime(2024, 11, 1)),
]
_DELIVERIES_WITH_LINES = [-1, 3, 5, 9, 12]


def generate_dirty_league(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = {"deliveries": _MARKERS, "csv_lines": _random_csv_lines(rng)}
    for table, row_count in _STORED_ROWS.items():
        tables[table.name] = [
            (
                key,
                *(
                    _random_value(rng, table, field, _VALUES)
                    for field in table.fields[1:]
                ),
            )
            for key in range(row_count)
        ]
        tables[table.feed_name] = _random_feed(rng, table, 3 * row_count)
    return tables


def _random_value(rng: Random, table, field: Field, pool: dict):
    if rng.random() < 0.1:
        return None
    if field.type != "bigint":
        return rng.choice(pool[field.type])
    parent = next(
        (p for name, p in _PARENTS.items() if field.name.endswith(name)), table
    )
    return 1 if rng.random() < 0.3 else rng.randrange(_STORED_ROWS[parent] * 5 // 4)


def _random_feed(rng: Random, table, row_count: int) -> list[tuple]:
    lines = []
    for line_id in rng.sample(range(-row_count, row_count), row_count):
        delivery_id = rng.choice(_DELIVERIES_WITH_LINES)
        pool = (
            _UNREADABLE if delivery_id in (3, 5) and rng.random() < 0.4 else _READABLE
        )
        values = tuple(_random_value(rng, table, field, pool) for field in table.fields)
        first_delivery_rows = [line[2:] for line in lines if line[1] == -1]
        if first_delivery_rows and rng.random() < 0.3:
            values = rng.choice(first_delivery_rows)
        lines.append((line_id, delivery_id, *values))
    return lines


def _random_csv_lines(rng: Random) -> list[tuple]:
    lines = [("north", "notes.csv", "Note"), ("north", "notes.csv", '"never closed')]
    for table in TABLES:
        for folder in ("north", "south/coast", "Öst"):
            headers = rng.sample(table.headers, len(table.headers))
            if folder == "Öst":
                headers = [*headers[1:], "Notes", headers[1], headers[0].lower()]
            file_lines = [
                _format_csv_line(rng, headers),
                *(_random_record(rng, table, headers) for _ in range(40)),
            ]
            lines += [(folder, table.file_name, text) for text in file_lines]
        lines += [("damaged", table.file_name, text) for text in ('Player"ID', "1", "")]
        lines += [("blank", table.file_name, text) for text in ("", "1", "1,2")]
        lines.append(("header only", table.file_name, ",".join(table.headers)))
    return [(10 * index, *line) for index, line in enumerate(lines)]


def _random_record(rng: Random, table, headers: list[str]) -> str:
    fields = {field.header: field for field in table.fields}
    pool = _UNREADABLE if rng.random() < 0.2 else _READABLE
    cells = [
        _random_value(rng, table, fields[h], pool) if h in fields else "x"
        for h in headers
    ]
    id_suffixes = ["", "", ".0", ".5"]
    cells = [
        f"{c}{rng.choice(id_suffixes)}" if isinstance(c, int) else c for c in cells
    ]
    line = _format_csv_line(rng, cells)
    malformed_lines = [
        "",
        line + ",",
        line + ',"cut',
        f'"{line}"x',
        "a\rb",
        _format_csv_line(rng, cells[:3]),
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.2 else line


def _format_csv_line(rng: Random, cells: list) -> str:
    def format_cell(text: str) -> str:
        needs_quotes = set(text) & set(',"\r\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_cell(cell or "") for cell in cells)
