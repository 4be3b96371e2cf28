"""Reference SQL, one file per query, stating in plain SQL what each query
returns over the archive tables (registered as views under their names).

A query file may start with ``-- include: name[, name]`` lines naming shared
CTE files (``_name.sql``: the archive, refined ledger, transfers and receipts;
the block archive; the parsed explorer pages); they are placed in front of the
query's own CTEs.  The test suite runs the SQL in DuckDB and compares it with
the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _compose(text: str, fragments: dict[str, str]) -> str:
    names: list[str] = []
    body: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- include:"):
            names += [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
        else:
            body.append(line)
    query = "\n".join(body).strip()
    if not names:
        return query if query.upper().startswith("SELECT") else "WITH " + query
    ctes = ",\n".join(fragments[n].strip() for n in names)
    joiner = "\n" if query.upper().startswith("SELECT") else ",\n"
    return f"WITH {ctes}{joiner}{query}"


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL text}`` for every query that has reference SQL."""
    files = [p for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    fragments = {p.name[1:-4]: p.read_text() for p in files if p.name.startswith("_")}
    return {p.name[:-4]: _compose(p.read_text(), fragments)
            for p in sorted(files, key=lambda p: p.name) if not p.name.startswith("_")}
