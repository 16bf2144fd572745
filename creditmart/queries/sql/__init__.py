"""Reference implementations of the queries in DuckDB SQL over the source tables.

Each file holds one SELECT, named for what it computes. It can reference another file by name and
use the macros `{date x}`, `{number x}` or `{integer x}` to parse the string `x` as that type.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_NUMBER = (
    r"CASE WHEN regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    " THEN TRY_CAST(trim(@) AS DOUBLE) END"
)
PARSE_MACROS = {
    "number": _NUMBER,
    "integer": f"TRY_CAST(trunc({_NUMBER}) AS INTEGER)",
    "date": (
        r"CAST(CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') THEN try_strptime(@, '%Y-%m-%d')"
        r" WHEN regexp_full_match(@, '\d\d?/\d\d?/\d{4}') THEN try_strptime(@, '%m/%d/%Y')"
        " END AS DATE)"
    ),
}


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the SQL files in this package and `extra_dirs` as standalone queries, keyed by name."""
    selects = {
        path.stem: _expand_macros(path.read_text(encoding="utf-8"))
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.glob("*.sql"))
    }
    return {name: _build_cte_query(name, selects) for name in selects}


def _expand_macros(text: str) -> str:
    macro_pattern = rf"\{{({'|'.join(PARSE_MACROS)}) ([^{{}}]+)\}}"
    return re.sub(
        macro_pattern, lambda match: PARSE_MACROS[match[1]].replace("@", match[2]), text
    )


def _build_cte_query(name: str, selects: dict[str, str]) -> str:
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", selects[current])
        dependencies[current] = [table for table in tables if table in selects]
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = (
        f"{cte} AS (\n{selects[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
