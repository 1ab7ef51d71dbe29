"""Reference SQL of the reports, for DuckDB over the raw tables.

Each ``<name>.sql`` file states what one report returns. A file may read other
reports by name as if they were tables; ``reference_sql`` inlines those as
common table expressions, so every statement reads only the raw tables.
"""

import re
from functools import cache
from importlib import resources


@cache
def _sources() -> dict[str, str]:
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text().strip().rstrip(";")
    return out


def _deps(body: str, name: str | None, seen: list[str]) -> None:
    for other in _sources():
        if other != name and other not in seen and re.search(rf"\b{other}\b", body):
            _deps(_sources()[other], other, seen)
    if name is not None and name not in seen:
        seen.append(name)


def with_dependencies(body: str) -> str:
    """``body`` with every report it reads by name inlined as a common table expression."""
    order: list[str] = []
    _deps(body, None, order)
    ctes = [f"{n} AS (\n{_sources()[n]}\n)" for n in order]
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


def reference_sql(name: str) -> str:
    """Self-contained SQL of report ``name`` over the raw tables."""
    order: list[str] = []
    _deps(_sources()[name], name, order)
    ctes = [f"{n} AS (\n{_sources()[n]}\n)" for n in order if n != name]
    body = _sources()[name]
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


def reference_queries() -> dict[str, str]:
    """Reference SQL of every report that has a reference file, keyed by report name."""
    return {n: reference_sql(n) for n in sorted(_sources()) if not n.startswith("_")}
