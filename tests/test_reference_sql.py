"""Every job with reference SQL returns exactly what the SQL states, on the
small scale factor and on the odd tables (nulls, repeated rows and keys)."""

import pytest

from berth.plans import (evaluation, ingest, modeling, monitoring, preparation, profiling, serving, tracking,
                         workspace)
from berth.plans import sql as reference_sql
from berth.streaming import jobs as streaming_jobs
from compare import diff, duck, rows_of_spark, rows_of_sql
from conftest import dataset

JOBS = {}
for module in (profiling, preparation, evaluation, tracking, ingest, workspace, serving, monitoring, modeling,
               streaming_jobs):
    for name in reference_sql.names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_reference_has_a_job():
    assert sorted(JOBS) == reference_sql.names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, folder, name):
    base = dataset(folder)
    con = duck(base)
    got = rows_of_spark(JOBS[name](spark, base))
    want = rows_of_sql(con, reference_sql.load(name))
    assert got == want, diff(got, want)
