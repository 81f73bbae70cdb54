"""Every job that has a ``<JOB>_SQL`` statement must return the rows DuckDB returns for it."""

import importlib
import os
import pkgutil

import pytest

import skyloom.plans as plans
from tests.compare import assert_same, duck


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(plans.__path__):
        m = importlib.import_module(f"skyloom.plans.{mod.name}")
        for name in dir(m):
            if name.endswith("_SQL") and not name.endswith("CTES_SQL") and not name.startswith("_"):
                fn = getattr(m, name[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(m, name), id=f"{mod.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    if not os.path.isdir(folder):
        pytest.skip(f"no {which} tables")
    assert_same(job(spark, folder), duck(folder), sql)
