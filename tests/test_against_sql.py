"""Every job with a reference statement agrees with DuckDB over the same tables.

Jobs are found by name: ``run_<job>`` in a plans module is compared with
``<JOB>_SQL`` in the same module when it exists. They run over the sf0.01
tables and over the small tables that hold nulls, repeats and repeated keys.
"""

import importlib
import os
import pkgutil

import pytest

import deskflow.plans
from tests.conftest import data_root
from tests.oracle import assert_same, duck


def _jobs():
    out = []
    for info in pkgutil.iter_modules(deskflow.plans.__path__):
        mod = importlib.import_module(f"deskflow.plans.{info.name}")
        for attr in dir(mod):
            if attr.startswith("run_"):
                name = attr[len("run_"):]
                sql = getattr(mod, f"{name.upper()}_SQL", None)
                if sql is not None:
                    out.append((name, getattr(mod, attr), sql))
    return sorted(out, key=lambda t: t[0])


JOBS = _jobs()
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def con_sf():
    return duck(data_root("sf0.01"))


@pytest.fixture(scope="module")
def con_odd():
    return duck(ODD)


def test_jobs_found():
    assert len(JOBS) >= 40


@pytest.mark.parametrize("name,run,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_sql_sf001(spark, con_sf, name, run, sql):
    assert_same(run(spark, data_root("sf0.01")), con_sf, sql)


@pytest.mark.parametrize("name,run,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_sql_odd(spark, con_odd, name, run, sql):
    assert_same(run(spark, ODD), con_odd, sql)
