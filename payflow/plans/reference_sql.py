"""Plain-SQL statements of what the jobs compute, for checking them.

Each `<name>.sql` file beside the job modules states one result in DuckDB's
dialect over the raw views `client_accounts`, `payment_events` and
`retry_logs`. Statements that work on the clean layer refer to the CTEs of
`clean_layer.sql` (clean_clients, clean_events, clean_retries and their
intermediate steps), which `statement()` puts in front of them. A file may
use another result as a subquery by writing `{{name}}`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent
SQL_DIRS = [SQL_DIR, SQL_DIR.parent / "streaming"]


@cache
def sql_file(name: str) -> str:
    for folder in SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(f"no SQL statement named {name}")


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def body(name: str) -> str:
    """A query's SQL with `{{other}}` placeholders replaced by that query's SQL."""
    text = sql_file(name).strip().rstrip(";")
    return _INCLUDE.sub(lambda m: f"(\n{body(m.group(1))}\n)", text)


def statement(name: str) -> str:
    """The full SQL statement for one result: the clean-layer CTEs, then the query."""
    return f"{sql_file('clean_layer').strip()}\nSELECT * FROM (\n{body(name)}\n)"


def available() -> list[str]:
    return sorted(p.stem for d in SQL_DIRS for p in d.glob("*.sql") if p.stem != "clean_layer")
