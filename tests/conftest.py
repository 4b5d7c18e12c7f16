import math
import os

import duckdb
import pytest

from tractscope.session import build_session

TABLES = ["outage_records", "outage_snapshots", "tract_shapes", "power_lines", "acs_estimates",
          "census_counts", "variable_catalog"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd`` under the test data root."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    yield s
    s.stop()


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v, digits=9):
    import datetime as _dt
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    return v


def rows_of(records, columns, digits=9):
    return sorted((tuple(norm(r[c], digits) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, duck_rows, columns=None, digits=9):
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, digits)
    want = rows_of(duck_rows, columns, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, columns):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9), (c, g, w)
            else:
                assert a == b, (c, g, w)


def duck_query(base, sql):
    con = duck(base)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]
