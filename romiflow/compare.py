"""Compare a Spark result with a DuckDB query over the same source tables.

Used by the test suite; also handy for reconciling a job against hand-written SQL.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame


def duckdb_rows(sql: str, folder: str, names: Iterable[str]) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each source registered as a view of its parquet file."""
    import duckdb

    con = duckdb.connect()
    try:
        for n in names:
            con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{n}.parquet')")
        rel = con.sql(sql)
        return list(rel.columns), rel.fetchall()
    finally:
        con.close()


def _norm(v):
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if v is not None and not isinstance(v, (bool, int, float, str)):
        return float(v)
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            v = "nan" if math.isnan(v) else round(v, 3)
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(out)


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(
    spark_df: DataFrame, columns: list[str], rows: list[tuple], *,
    rel: float = 1e-9, abs_tol: float = 1e-9, show: int = 5,
) -> str | None:
    """None when both sides hold the same rows, doubles equal within tolerance."""
    if list(spark_df.columns) != list(columns):
        return f"columns differ: spark {spark_df.columns} vs sql {columns}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)
    if len(got) != len(want):
        extra = Counter(got) - Counter(want)
        missing = Counter(want) - Counter(got)
        return (
            f"row counts differ: spark {len(got)} vs sql {len(want)}\n"
            f"  only in spark: {list(extra.elements())[:show]}\n  only in sql: {list(missing.elements())[:show]}"
        )
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(x, y, rel, abs_tol) for x, y in zip(g, w))]
    if not bad:
        return None
    return f"{len(bad)} of {len(got)} rows differ, e.g.\n" + "\n".join(f"  spark {g}\n  sql   {w}" for g, w in bad[:show])
