import datetime
import math
import os
import sys
from pathlib import Path

import duckdb
import pandas as pd
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from voltframe.session import ensure_shared_dir, local_session

TABLE_NAMES = ["meter_readings", "meters", "weather_stations", "weather_payloads", "load_exports"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(cores=4, shuffle_partitions=4, app="voltframe-tests")
    ensure_shared_dir(s, str(tmp_path_factory.mktemp("shared")))
    s.conf.set("spark.sql.shuffle.partitions", "4")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    return v


def assert_frame_matches(spark_df, expected_pdf, keys, rel=1e-6, abs_tol=1e-6):
    """Compare a Spark result with an expected pandas frame, row by row on ``keys``."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected_pdf.columns), (cols, list(expected_pdf.columns))
    exp = expected_pdf[cols]
    assert len(got) == len(exp), (len(got), len(exp))
    got = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for i in range(len(got)):
        for c in cols:
            x, y = _norm(got.at[i, c]), _norm(exp.at[i, c])
            if x is None or y is None:
                assert x is None and y is None, (c, i, x, y, dict(got.iloc[i]))
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, i, x, y)
            else:
                if isinstance(x, datetime.date) and isinstance(y, datetime.date) and type(x) is not type(y):
                    x, y = str(x)[:10], str(y)[:10]
                assert x == y, (c, i, x, y)
