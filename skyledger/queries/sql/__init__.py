"""Reference implementations of the queries in plain DuckDB SQL, over views named after the input tables.

The SQL is deliberately naive, for example building every join pair or using one window per aircraft. Tests validate
the Spark plans against it. Each query module has its own directory, and `shared` contains common steps.
A script declares its dependencies on other scripts with lines of the form `-- uses: a, b`.
"""

import re
from functools import cache
from importlib.resources import files


def names() -> list[str]:
    return sorted(_load_sql_scripts())


def statement(name: str) -> str:
    """Build a self-contained statement for the named script, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_scripts()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_scripts() -> dict[str, str]:
    directories = [entry for entry in files(__name__).iterdir() if entry.is_dir()]
    scripts = [
        entry
        for directory in directories
        for entry in directory.iterdir()
        if entry.name.endswith(".sql")
    ]
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }


def _resolve_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.*)$", _load_sql_scripts()[name], re.MULTILINE)
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return [
        *(
            script_name
            for dep in direct_deps
            for script_name in _resolve_dependencies(dep)
        ),
        name,
    ]
