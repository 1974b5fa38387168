"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import json
import math
import os

import duckdb


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("num", decimal.Decimal(v).normalize() if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", float(f"{v:.9g}") if abs(v) > 1e-6 else 0.0)
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("str", str(v))


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, source_dir: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(source_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, b = normalised(got), normalised(expected)
        if a != b:
            missing = [r for r in b if r not in a][:5]
            extra = [r for r in a if r not in b][:5]
            raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; extra {extra}")


def parse_json(text):
    return json.loads(text, parse_float=decimal.Decimal)
