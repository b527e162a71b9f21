"""Reference SQL for the named queries, as DuckDB text over the input tables.

Each ``sql/<query>.sql`` file states what one query returns, over views named
after the input tables. Files that use the validation rules refer to the CTEs
of ``sql/_validation.sql`` (clean dimensions, deduplicated plays, enriched and
validated plays, dispositions, event-day metrics), which are prepended here.
The tests run the Spark queries against these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "_validation.sql"


def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def statement(name: str) -> str:
    """The complete SQL text of one query."""
    body = _body(name)
    shared = _body(SHARED.removesuffix(".sql"))
    if body.upper().startswith("WITH "):
        return f"WITH {shared},\n{body[5:]}"
    return f"WITH {shared}\n{body}"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != SHARED)


def at_load_time(name: str, loaded_at: str) -> str:
    """SQL of a query whose loaded items carry the load time, for a fixed
    ``loaded_at`` (ISO text, with zone). These are kept apart from ``ALL``
    because the queries themselves stamp the current time."""
    body = (SQL_DIR / "at_load_time" / f"{name}.sql").read_text().strip().replace("{loaded_at}", loaded_at)
    shared = _body(SHARED.removesuffix(".sql"))
    return f"WITH {shared},\n{body[5:]}"


def at_load_time_names() -> list[str]:
    return sorted(p.stem for p in (SQL_DIR / "at_load_time").glob("*.sql"))


ALL = {name: statement(name) for name in names()}
