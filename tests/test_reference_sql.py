"""Every job that has a ``<JOB>_SQL`` constant beside it must return the same
rows as that SQL run by DuckDB over the same tables."""

import importlib
import pkgutil

import pytest

import millrace.plans
from tests.compare import assert_same_rows, duck_connect


def _jobs_with_sql():
    found = []
    for info in pkgutil.iter_modules(millrace.plans.__path__):
        module = importlib.import_module(f"millrace.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(module, attr), id=f"{info.name}.{name}"))
    return found


JOBS = _jobs_with_sql()


@pytest.fixture(scope="module")
def duck(sf_medium):
    return duck_connect(sf_medium)


@pytest.mark.parametrize("job, sql", JOBS)
def test_job_matches_sql(spark, sf_medium, duck, job, sql):
    assert_same_rows(job(spark, sf_medium), duck, sql)


@pytest.mark.parametrize("job, sql", JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_connect(odd_dir), sql)
