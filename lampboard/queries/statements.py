"""DuckDB SQL equivalents of the queries, over views named after the landed tables.

Each file in ``sql`` contains one ``SELECT``. A ``-- uses: a, b`` line declares the other files that
it references as tables.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    """Return whether the query ``name`` has a SQL equivalent."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        sql_by_name[cte_name] = (_SQL_FOLDER / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        dependencies[cte_name] = re.findall(
            r"\w+", " ".join(re.findall(r"(?m)^-- uses:(.*)", sql_by_name[cte_name]))
        )
        pending += [
            dependency
            for dependency in dependencies[cte_name]
            if dependency not in sql_by_name
        ]
    ctes = (
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH {}\nSELECT * FROM {}".format(",\n".join(ctes), name)
