"""Reference implementations of the queries in DuckDB SQL, run against views named after the input tables.

Each file is named after the result it computes. A `{{name}}` placeholder expands to another file's statement, in
parentheses. The statements favor readability over performance and share no logic with the Spark code.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def get_statement(name: str) -> str:
    """Return the named SQL statement with all `{{name}}` placeholders expanded recursively."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_statement(match[1])})", template
    )
