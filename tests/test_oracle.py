"""Every job with reference SQL returns exactly the rows its SQL states,
on the regular tables and on the small copy full of nulls and repeats."""

from __future__ import annotations

import os

import pytest

from tableguard.plans import jobs
from tableguard.plans.oracle import ORACLE_SQL
from tests.compare import diff


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sf_dir, name):
    problems = diff(getattr(jobs, name)(spark, sf_dir), ORACLE_SQL[name], sf_dir)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    problems = diff(getattr(jobs, name)(spark, odd), ORACLE_SQL[name], odd)
    assert not problems, "\n".join(problems)
