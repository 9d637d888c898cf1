"""Compare a Spark DataFrame with rows from DuckDB as multisets of normalised values."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["submissions", "topic_messages", "stored_posts", "cursors", "feeds"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return int((v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(f.name))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    names, expected = duck_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    cg, ce = Counter(got), Counter(expected)
    missing, extra = ce - cg, cg - ce
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
    return len(got)
