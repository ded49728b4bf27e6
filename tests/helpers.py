"""Comparison helpers: DuckDB statements over Parquet tables, row multisets, fixture tables."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

TABLES = ["member_links", "member_profiles", "review_records", "business_listings", "landing_lines", "places"]

ARROW_SCHEMAS = {
    "member_links": pa.schema([("user_id", pa.int64()), ("friends", pa.list_(pa.int64()))]),
    "member_profiles": pa.schema([("user_id", pa.int64())] + [(c, pa.string()) for c in
                                  ("first_name", "last_name", "address", "city", "state", "zip")]),
    "review_records": pa.schema([("review_id", pa.string()), ("user_id", pa.string()),
                                 ("business_id", pa.string()), ("rating", pa.float64())]),
    "business_listings": pa.schema([("business_id", pa.string()), ("address", pa.string()),
                                    ("categories", pa.string())]),
    "landing_lines": pa.schema([("line_id", pa.int64()), ("feed", pa.string()), ("line", pa.string())]),
    "places": pa.schema([("place_id", pa.int64()), ("city", pa.string()), ("state", pa.string())]),
}


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return [tuple(normalise(v) for v in row) for row in con.sql(sql).fetchall()]


def same_rows(actual: list[tuple], expected: list[tuple]) -> bool:
    return sorted(actual, key=repr) == sorted(expected, key=repr)


def write_tables(folder: str, **tables: list[tuple]) -> str:
    """Write small tables, given as row tuples, as single Parquet files ``<folder>/<name>.parquet``.

    Tables not given are written empty, so every job finds all six.
    """
    for name, schema in ARROW_SCHEMAS.items():
        rows = tables.get(name, [])
        columns = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(col), type=f.type) for f, col in zip(schema, columns)}, schema=schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder
