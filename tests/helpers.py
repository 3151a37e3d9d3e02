"""Row normalisation for comparing Spark results with DuckDB or brute force."""

from __future__ import annotations

import decimal
import math

FEEDS = ("customers", "sellers", "products", "category_translation", "order_headers",
         "order_items", "order_payments", "order_reviews", "customer_changes", "seller_changes")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    for f in FEEDS:
        con.execute(f"CREATE VIEW {f} AS SELECT * FROM read_parquet('{folder}/{f}.parquet')")
    return con.execute(sql).fetchall()
