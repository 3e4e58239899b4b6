"""Each analysis with reference SQL returns the same rows as DuckDB over the same tables."""

import math

import duckdb
import pytest

from spokeshare import jobs
from spokeshare.plans.oracle import oracle_queries

TABLES = ("trips", "stations", "bike_types", "scenarios", "allocations", "sensitivity_cases", "alert_rules",
          "trip_ends", "trip_bikes", "station_docks", "weather")


def _norm(rows):
    def v(x):
        if isinstance(x, float):
            return None if math.isnan(x) else round(x, 6)
        return x

    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return c


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, sf001, con, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    want = con.execute(oracle_queries()[name]).fetchall()
    assert _norm(got) == _norm(want)
