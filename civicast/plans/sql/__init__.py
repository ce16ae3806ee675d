"""Reference SQL (DuckDB dialect) stating exactly what many queries return.

`<query>.sql` holds one query over the raw tables, registered under their
names. A first line `-- uses: a, b` names shared common table expressions,
kept in `_a.sql`, `_b.sql` as `a AS (...)`, in dependency order; they are
placed in front of the query. Tests compare the Spark jobs with this SQL."""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return fh.read()


def assemble(text: str) -> str:
    """Prefix a query with the shared expressions its `-- uses:` line names."""
    first, _, rest = text.partition("\n")
    if not first.startswith("-- uses:"):
        return text
    names = [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    ctes = ",\n".join(_read(f"_{n}.sql").strip() for n in names)
    return f"WITH {ctes}\nSELECT * FROM (\n{rest.strip()}\n) AS q\n"


def reference_sql() -> dict[str, str]:
    """Query name -> complete SQL text."""
    return {name[:-4]: assemble(_read(name)) for name in sorted(os.listdir(_HERE))
            if name.endswith(".sql") and not name.startswith("_")}
