"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

from tessera.sources.landing import LANDING_TABLES


def norm(value):
    if isinstance(value, Decimal):
        return f"{value:.2f}"
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duckdb(folder: str, sql: str):
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)
