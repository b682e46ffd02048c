"""Load the reference SQL, in DuckDB's dialect, that defines each query's expected result.

The files are in the ``sql`` directory next to each package's ``queries`` module. They favor
readability over performance, and the tests compare the Spark queries against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def sql_files(folder: Path = _PACKAGE_DIR) -> dict[str, Path]:
    """Return the path of every SQL file under ``folder``, keyed by statement name."""
    return {path.stem: path for path in folder.rglob("*.sql")}


def load_sql(name: str, folder: Path = _PACKAGE_DIR) -> str:
    """Load the named statement, expanding each ``{{other}}`` reference into a subquery."""
    sql = sql_files(folder)[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", sql)
