"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<name>.sql`` file is one SELECT over the raw tables or over other
named statements it lists in a ``-- needs:`` header line.  ``statement(name)``
inlines those dependencies as common table expressions, giving one
self-contained query that any SQL engine with the raw tables registered as
views can run.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _body(name: str) -> tuple[str, tuple[str, ...]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: list[str] = []
    lines = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs += [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
        else:
            lines.append(line)
    return "\n".join(lines).strip().rstrip(";"), tuple(needs)


def _order(name: str, seen: list[str]) -> None:
    for dep in _body(name)[1]:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """A self-contained SQL query for ``name`` with its dependencies inlined."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    body = _body(name)[0]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[0]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS q"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
