"""Generator for a small, deliberately messy synthetic company dataset.

Values are sampled from short lists of edge cases to produce duplicate and colliding keys, ties
between groups, and every format of missing value, date, number and list.
"""

import random
from datetime import date, datetime
from pathlib import Path

from smeltery.company import EDUCATION_LEVELS
from smeltery.functions.missing import PLACEHOLDERS
from tests.support import RAW_COLUMNS, add_extracts

_MISSING_VALUES = [
    None,
    None,
    None,
    "",
    "   ",
    *PLACEHOLDERS,
    "NAN",
    "Null",
    " null ",
    "\t",
    "Unknown",
    "\xa0",
]
_DATES = [
    *(
        "2024-01-31",
        "2024-1-5",
        " 2024-12-01\n",
        "2025-06-30T09:30:00",
        "2025-07-01 at noon",
    ),
    *(
        "2024",
        "2025-3",
        "2024-02-30",
        "31/01/2024",
        "20240-01-01",
        "+2024-01-01",
        "0000-01-01",
    ),
]
_NUMBERS = [
    *(
        "100",
        "8000",
        "250000",
        "0",
        "-7",
        "+42",
        "12.75",
        "-.5",
        "5.",
        " 300 ",
        "1e3",
        "1,200",
    ),
    *("$5", "CC12", "2147483648", "0x1F", "1f", "Infinity", "٣", "9" * 25),
]
_LISTS = [
    *(
        '["Go", "SQL"]',
        "['SQL','Rust']",
        '["Go", "Go", null, " ", "go "]',
        '["it\'s", "a\\"b"]',
    ),
    *('["Go"', "Go; SQL", "[1, 2]", '["Go"] and more', '{"a": "Go"}', ' [ "Zig" ] '),
]
_LABELS = [
    "Done",
    "Done",
    "done",
    "In Progress",
    "In Progress",
    "in_progress",
    "IN-PROGRESS ",
    "Ünï/c=de%20",
]
_TEXTS = [
    'say "hi", then',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "#hash",
    " pad ",
    "森😀",
    "x" * 5000,
]
_VALUES_BY_COLUMN = {
    "education": [*EDUCATION_LEVELS, "phd", "Master’s Degree"],
    "employment_type": ["Full-time", "Full-time", "full-time", "Part-time"],
    "currency": ["USD", "USD", "USD", "usd", "EUR"],
    "company_name": [
        "Acme, Inc.",
        "ACME INC",
        "Acme Ink",
        "Acmes Inc",
        "Ac me",
        "森林森林森",
        "森林😀林森",
        "Zenith",
    ],
    "email": [
        " A@b.example\t",
        "a@b.example",
        "a@@b.example",
        "É@b.example",
        "a@b",
        "a b@c.example",
    ],
    "phone": ["+999 123-4567", "9991234567", "123 456", "1" * 16, "(999) 765.4321"],
    "address": [
        "1 Long Row\nOldtown, 123",
        "  2  Long\tRow\nOLDTOWN,  9\n",
        " Unknown\n",
        "\n",
    ],
    **dict.fromkeys(
        ["description", "success_metrics", "customer_feedback", "contact_person"],
        _TEXTS,
    ),
    **dict.fromkeys(["skills", "certifications", "tags", "tech_stack"], _LISTS),
}
_VALUES_BY_TYPE = {
    "int": [0, 1, 2, 8, 40, 90, 7200, -3, 2**31 - 1],
    "bigint": [0, 1, 40, 41, 42, 43, 44, 45, 90, 7200, -3, 2**31, 10**12],
    "float": [0.0, 0.25, 4.1, 4.1, 5.0, 5.5, -1.0, float("nan")],
    "boolean": [True, False],
    "date": [
        *(date(2014, 5, 2), date(2018, 7, 15), date(2018, 7, 16), date(2024, 11, 15)),
        *(date(2025, 1, 1), date(2025, 3, 14), date(2025, 6, 30), date(2025, 7, 1)),
    ],
    "timestamp_ntz": [
        datetime(2025, 7, 1),
        datetime(2025, 7, 1, 23, 59, 59),
        datetime(2025, 7, 2),
    ],
    "array<string>": [
        [],
        ["Go"],
        ["SQL", None, " ", "SQL", "N/A"],
        [""],
        ["go ", "Rust"],
    ],
}
_PARENT_TABLES = {
    "department_id": "departments",
    "project_id": "projects",
    "client_id": "client_accounts",
    **dict.fromkeys(
        ["manager_id", "employee_id", "account_manager_id", "assigned_to"], "employees"
    ),
}
_ROW_COUNTS = {
    "departments": 30,
    "employees": 160,
    "salary_history": 300,
    "client_accounts": 50,
    "projects": 90,
    "tasks": 200,
    "events": 40,
}
_NUMERIC_COLUMN_SUFFIXES = (
    "budget",
    "count",
    "revenue",
    "center",
    "size",
    "value",
    "score",
    "potential",
    "dependencies",
)


def _random_value(
    rng: random.Random, table: str, column: str, data_type: str
) -> object:
    if rng.random() < 0.12:
        return rng.choice(_MISSING_VALUES) if data_type == "string" else None
    if data_type != "string":
        return rng.choice(
            _VALUES_BY_TYPE["float" if data_type == "double" else data_type]
        )
    if column == "id" or column in _PARENT_TABLES:
        return f"k{rng.randrange(_ROW_COUNTS[_PARENT_TABLES.get(column, table)] // 2)}"
    if column.endswith(("date", "since")):
        return rng.choice(_DATES)
    if column.endswith(_NUMERIC_COLUMN_SUFFIXES):
        return rng.choice(_NUMBERS)
    if table == "employees" and column == "email" and rng.random() < 0.7:
        return f"Person{rng.randrange(150)}@staff.example"
    return rng.choice(_VALUES_BY_COLUMN.get(column, _LABELS))


def write_edge_case_extracts(data_dir: Path, seed: int) -> str:
    """Write the synthetic extracts as two files per table and return the data directory."""
    rng = random.Random(seed)

    def make_record(table: str) -> dict:
        return {
            name: _random_value(rng, table, name, data_type)
            for name, data_type in RAW_COLUMNS[table].items()
        }

    tables = {
        name: [{}, *(make_record(name) for _ in range(count))]
        for name, count in _ROW_COUNTS.items()
    }
    for feed, table in (("employee_updates", "employees"), ("task_updates", "tasks")):
        tables[feed] = [
            {
                "update_id": update_id,
                "changed_at": rng.choice(_VALUES_BY_TYPE["timestamp_ntz"]),
                **make_record(table),
            }
            for update_id in range(60)
        ]
    add_extracts(data_dir, **tables)
    return add_extracts(
        data_dir, **{name: rng.sample(rows, 8) for name, rows in tables.items()}
    )
