"""Every job that has reference SQL returns exactly the rows DuckDB computes from that SQL,
on the regular feed and on a copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from orderlake import jobs
from orderlake.plans.sql import available, reference_sql
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    source = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, source), duck(source), reference_sql(name))
