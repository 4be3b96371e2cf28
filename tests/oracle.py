"""Run the reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLE_NAMES = ("transactions", "blocks", "api_pages", "refined_shards")

# Columns holding JSON text, compared as parsed JSON.
JSON_COLUMNS = {"parse_api_pages": ("result",)}


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "nan")
        return ("float", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("dec", Decimal(v).normalize() if v != 0 else Decimal(0))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _json_norm(v):
    if v is None:
        return None
    try:
        return ("json", json.dumps(json.loads(v, parse_float=Decimal), sort_keys=True, default=str))
    except ValueError:
        return ("text", v)


def compare(spark_df, root: str, sql: str, limit: int = 5, json_cols=()) -> str | None:
    """None when the rows agree as multisets, else a short description.

    Columns named in ``json_cols`` hold JSON text and compare as parsed JSON.
    """
    cols, expected = duckdb_rows(root, sql)
    got_rows = spark_df.collect()
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: sql {cols} vs spark {got_cols}"
    js = {i for i, c in enumerate(cols) if c in json_cols}

    def key(r):
        return tuple(_json_norm(x) if i in js else norm(x) for i, x in enumerate(r))

    exp = Counter(key(r) for r in expected)
    got = Counter(key(r) for r in got_rows)
    if exp == got:
        return None
    missing = list((exp - got).elements())[:limit]
    extra = list((got - exp).elements())[:limit]
    return (f"{len(expected)} expected rows, {len(got_rows)} rows; "
            f"missing {missing} extra {extra}")
