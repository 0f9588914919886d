"""Every job that has a reference SQL file gives exactly the rows the SQL gives, on the
sf0.01 tables and on the small tables with NULLs, repeated rows and repeated keys."""

import pytest

from riskbars.plans import jobs
from tests.reference import compare, reference_names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    df = getattr(jobs, name)(spark, f"{data_dir}/{folder}")
    only_job, only_ref = compare(df, name, f"{data_dir}/{folder}")
    assert not only_job and not only_ref, (
        f"{sum(only_job.values())} rows only from the job, e.g. {list(only_job)[:2]}; "
        f"{sum(only_ref.values())} rows only from SQL, e.g. {list(only_ref)[:2]}")
