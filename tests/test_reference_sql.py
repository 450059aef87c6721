"""Library jobs over the stored tables agree with their DuckDB reference SQL."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from tidyflow.plans import tables

JOBS = ["normalized_drivers", "drivers_without_sentinels", "drivers_without_age_unit", "driver_ages",
        "driver_valid_ages", "driver_services", "drivers_from_json", "relanded_paths", "late_files", "run_history", "repaired_cafe_sales",
        "driver_master", "ingest_waits", "file_changes"]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference(spark, data_root, scale, job):
    data_dir = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("cafe_sales", "driver_records", "landing_files", "file_lines", "ingest_runs", "landed_blobs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    want = Counter(tuple(norm(v) for v in r) for r in con.execute(tables.reference_sql(job)).fetchall())
    got = Counter(tuple(norm(v) for v in r) for r in getattr(tables, job)(spark, data_dir).collect())
    assert got == want
