"""Independent SQL for the jobs, used to test them on another engine.

Each ``<name>.sql`` file holds one SELECT computing the relation ``name`` from
the raw tables (registered as views under their export names) or from other
relations of this folder; its ``-- needs:`` line lists those relations.
``statement(name)`` inlines the needed relations as common table
expressions, giving one self-contained statement written for DuckDB.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def _source(name: str) -> tuple[str, tuple[str, ...]]:
    text = (_HERE / f"{name}.sql").read_text()
    needs: tuple[str, ...] = ()
    body = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = tuple(n.strip() for n in line[len("-- needs:"):].split(",") if n.strip())
        elif not line.startswith("--"):
            body.append(line)
    return "\n".join(body).strip(), needs


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _order(name: str, seen: list[str]) -> None:
    for dep in _source(name)[1]:
        if not (_HERE / f"{dep}.sql").exists():
            continue  # a raw table, registered as a view
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """One statement computing ``name`` with its dependencies inlined."""
    deps: list[str] = []
    _order(name, deps)
    body = _source(name)[0]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_source(d)[0]}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
