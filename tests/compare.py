"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from typing import Any

import duckdb

TABLES = ("track_rows", "catalog_tracks", "track_files", "search_terms", "explorer_filters")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v: Any) -> Any:
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if type(v).__name__ == "date" else v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def rows_equal(spark_rows: list[tuple], duck_rows: list[tuple], tol: float = 1e-6) -> str | None:
    """None when both row multisets agree (floats within tol); else a short difference."""
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, float(y), rel_tol=tol, abs_tol=tol):
                    return f"{ra} vs {rb}"
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                if not math.isclose(float(x), y, rel_tol=tol, abs_tol=tol):
                    return f"{ra} vs {rb}"
            elif x != y:
                return f"{ra} vs {rb}"
    return None
