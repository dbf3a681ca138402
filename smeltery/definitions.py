"""Independent reference implementations of the queries, in DuckDB SQL.

A ``<name>.sql`` file next to a query's code defines its expected result over views named after the
raw tables, written for simplicity rather than scale. The tests compare each query to its reference.
A file may select from another by name and use the macros below. Processing timestamps are omitted.
"""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER_PATTERN = (
    r" *|\[\]|\{\}|null|NULL|None|N/A|n/a|nan|NaN|undefined|UNDEFINED"
)
_LIST_ITEM_PATTERN = r"""("([^"\\]|\\.)*"|''[^''\\]*''|null)"""
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"

# Macros are called as ``$name(argument)``; the argument replaces each @ in the template.
_MACROS = {
    "missing": f"coalesce(CAST(@ AS VARCHAR) SIMILAR TO '{_PLACEHOLDER_PATTERN}', true)",
    "gap": f"coalesce(CAST(@ AS VARCHAR) SIMILAR TO '{_PLACEHOLDER_PATTERN}|[nN][aA][nN]', true)",
    "present": "CASE WHEN NOT $missing(@) THEN @ END",
    "is_number": rf"(@ SIMILAR TO '\s*{_NUMBER_PATTERN}\s*')",
    "whole": "IF($is_number(@), TRY_CAST(trunc(TRY_CAST(@ AS DECIMAL(38, 15))) AS BIGINT), NULL)",
    "int": r"IF(@ SIMILAR TO '[+-]?\d+', TRY_CAST(@ AS INTEGER), NULL)",
    "float": rf"IF(@ SIMILAR TO '\s*{_NUMBER_PATTERN}([eE][+-]?\d+)?\s*', TRY_CAST(@ AS FLOAT), NULL)",
    "readable_date": (
        r"CASE WHEN @ SIMILAR TO '(?s)\s*\d{4}(-\d\d?(-\d\d?([T ].*)?)?)?\s*' THEN TRY_CAST("
        r"regexp_extract(regexp_extract(@, '[\d-]+') || '-1-1', '\d+-\d+-\d+') AS DATE) END"
    ),
    "known_date": "CASE WHEN year($readable_date(@)) >= 1 THEN $readable_date(@) END",
    "date_text": "printf('%04d-%02d-%02d', year(@), month(@), day(@))",
    "entries": (
        rf"CASE WHEN @ SIMILAR TO '\s*\[\s*({_LIST_ITEM_PATTERN}\s*(,\s*{_LIST_ITEM_PATTERN}\s*)*)?\]\s*' THEN list_filter("
        "[IF(item[1] = chr(39), item[2:-2], item ->> '$') "
        f"FOR item IN regexp_extract_all(@, '{_LIST_ITEM_PATTERN}')], "
        "lambda entry: trim(entry, ' ') <> '') ELSE [] END"
    ),
    "ascii_lower": "translate(@, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
    "flag": "CASE WHEN @ > 30 THEN 'Red' WHEN @ > 10 THEN 'Yellow' ELSE 'Green' END",
    "cents": "round(CAST(@ AS VARCHAR)::DECIMAL(38, 18), 2)::DOUBLE",
    "rank": "CASE WHEN @ IS NOT NULL THEN rank() OVER (ORDER BY @ DESC NULLS LAST) END",
    "level": (
        "coalesce(list_position(['High School', 'Associate''s Degree', 'Bachelor''s Degree', "
        "'Master''s Degree', 'PhD'], @), 0)"
    ),
}
_MACRO_CALL_PATTERN = re.compile(r"\$(\w+)\(((?:[^()]|\([^()]*\))*)\)")
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definition_files() -> dict[str, Path]:
    """Map each definition name to the path of its SQL file."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def get_definition_sql(name: str) -> str:
    """Return a standalone SQL statement for the named definition."""
    return build_standalone_sql(definition_files()[name].read_text("utf-8"))


def build_standalone_sql(sql: str) -> str:
    """Expand the macros in ``sql`` and prepend the definitions it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, cte_sql: str) -> None:
        for table in _TABLE_REF_PATTERN.findall(cte_sql):
            if table in definition_files() and table not in ctes:
                add_cte(table, definition_files()[table].read_text("utf-8"))
        ctes[name] = f"{name} AS (\n{_expand_macros(cte_sql)})"

    add_cte("answer", sql)
    return f"WITH {', '.join(ctes.values())} SELECT * FROM answer"


def _expand_macros(sql: str) -> str:
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _expand_macros(_MACROS[match[1]].replace("@", match[2])), sql
    )
