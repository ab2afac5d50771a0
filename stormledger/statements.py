"""Reference SQL statements, in DuckDB's dialect, for validating job results.

Each statement is a ``.sql`` file next to the code that it validates. A statement may select from
another by its file name, and may use the ``readable_date(column)`` and ``readable_amount(column)``
macros.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_READER_CALL = re.compile(r"\b(readable_date|readable_amount)\((\w+)\)")


def _load_sql(name: str) -> str:
    def expand_macro(match: re.Match) -> str:
        return "(\n" + _load_sql(match[1]).replace("$text", match[2]) + "\n)"

    return _READER_CALL.sub(
        expand_macro, _SQL_FILES[name].read_text(encoding="utf-8").strip()
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table for table in _RELATION.findall(_load_sql(name)) if table in _SQL_FILES
    ]
    return [
        *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
        name,
    ]


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for ``name``."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build the SQL statement for ``name``, with its dependencies included as CTEs.

    The statement reads from views named after the stored tables.
    """
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql(cte_name)}\n)" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
