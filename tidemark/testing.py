"""Compare a Spark result with reference SQL run by DuckDB over the same feeds."""

from __future__ import annotations

import glob
import os

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DateType


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` with every Parquet table of ``data_dir`` as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(value) -> str:
    if value is None or (not isinstance(value, str) and pd.isna(value)):
        return "<null>"
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else f"{value:.9g}"
    if hasattr(value, "item"):
        return _cell(value.item())
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return str(value)


def _normal(frame: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame({col: [_cell(v) for v in frame[col].astype(object)] for col in columns})
    return out.sort_values(columns).reset_index(drop=True)


def differences(spark_df: DataFrame, sql: str, data_dir: str) -> str | None:
    """None when the Spark rows equal the SQL rows as multisets, else a summary."""
    ours = spark_df.toPandas()
    theirs = duckdb_frame(sql, data_dir)
    for field in spark_df.schema.fields:
        if isinstance(field.dataType, DateType) and field.name in theirs.columns:
            theirs[field.name] = pd.to_datetime(theirs[field.name]).dt.date
    columns = list(ours.columns)
    if sorted(columns) != sorted(theirs.columns):
        return f"columns differ: {columns} vs {list(theirs.columns)}"
    a, b = _normal(ours, columns), _normal(theirs, columns)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    if a.equals(b):
        return None
    merged = a.merge(b, how="outer", indicator=True)
    diff = merged[merged["_merge"] != "both"]
    return f"{len(diff)} differing rows, e.g.\n{diff.head(6).to_string()}"
