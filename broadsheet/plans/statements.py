"""Reference SQL (DuckDB dialect) that specifies each job's output, written for clarity rather than speed.

Each ``<job>.sql`` file is located next to the job of the same name. Files that start with an underscore are shared
fragments. A statement can reference another by name as a table, and ``{{fragment a=x}}`` inlines a fragment in
parentheses with ``$a`` replaced by ``x``.
"""

import re
from functools import cache
from pathlib import Path
from string import Template


def names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL statement."""
    return sorted(
        name for name, path in _files().items() if not path.name.startswith("_")
    )


def load_sql_statement(name: str) -> str:
    """Build a self-contained query over the tables in ``sources.schemas.TABLE_SCHEMAS``, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _expand_template(cte_name)
            for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
                if table in _files():
                    add_cte(table)
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _expand_template(template_name: str, **substitutions: str) -> str:
    def expand_include(match: re.Match) -> str:
        name, *arguments = match[1].split()
        return f"(\n{_expand_template(name, **dict(argument.split('=') for argument in arguments))})"

    sql = Template(_files()[template_name].read_text(encoding="utf-8")).safe_substitute(
        substitutions
    )
    return re.sub(r"\{\{(.+?)\}\}", expand_include, sql, flags=re.DOTALL)


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem.lstrip("_"): path for path in Path(__file__).parent.rglob("*.sql")
    }
