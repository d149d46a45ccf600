"""Every job that carries a DuckDB statement gives the same rows as the statement."""

import importlib
import pkgutil

import pytest

import marketweave.plans
from tests.compare import assert_same


def _pairs():
    for info in pkgutil.iter_modules(marketweave.plans.__path__):
        mod = importlib.import_module(f"marketweave.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(mod, name), id=f"{info.name}.{fn.__name__}")


@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_matches_statement(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_matches_statement_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
