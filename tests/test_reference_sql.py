"""Each query with reference SQL gives the rows DuckDB computes from the same landing tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from reviewyard.plans import jobs
from reviewyard.plans.reference_sql import REFERENCE_SQL

VIEWS = ["landed_files", "business_lines", "user_lines", "review_lines", "load_history"]
ORDERED = {"quarterly_review_trends", "monthly_review_trends", "quarterly_review_volume",
           "top_rated_businesses", "open_business_ranking", "user_engagement_by_tenure",
           "top_influencers"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    out = getattr(jobs, name)(spark, folder)
    got = [tuple(_norm(x) for x in r) for r in out.collect()]
    cols, want = _duck(folder, REFERENCE_SQL[name])
    assert out.columns == cols
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)

