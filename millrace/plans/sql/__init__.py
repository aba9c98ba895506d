"""Loader for the reference SQL statements kept beside the jobs.

Statements that read ``requests`` (parsed access-log lines), ``visits`` (their
sessions) or ``keyed`` (fetches with URL keys) get the shared definition of that relation as a
leading common table expression.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)

_SHARED = {"requests": "requests.cte.sql", "visits": "visits.cte.sql", "keyed": "url_key.cte.sql"}


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as f:
        return f.read().strip()


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.endswith(".cte.sql"))


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job ``name``."""
    body = _read(f"{name}.sql")
    ctes, read = [], body
    for relation, file in reversed(_SHARED.items()):  # later ones may read earlier ones
        if re.search(rf"\b(FROM|JOIN)\s+{relation}\b", read):
            ctes.insert(0, _read(file))
            read += ctes[0]
    if not ctes:
        return body
    lines = [l for l in body.splitlines() if not l.startswith("--")]
    stmt = "\n".join(lines).strip()
    shared = ",\n".join(ctes)
    if stmt[:5].upper() == "WITH ":
        return f"WITH {shared},\n{stmt[5:]}"
    return f"WITH {shared}\n{stmt}"
