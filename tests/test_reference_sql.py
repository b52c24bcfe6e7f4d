"""Every job that has reference SQL beside it returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import importlib

import pytest
from oracle import same_rows

MODULES = ["baskets", "factors", "portfolio", "refresh", "quality", "market", "feed", "research", "strategy"]


def _cases():
    for name in MODULES:
        module = importlib.import_module(f"panelforge.plans.{name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
                yield pytest.param(name, attr[:-4].lower(), attr, id=f"{name}.{attr[:-4].lower()}")


@pytest.mark.parametrize("module,job,constant", list(_cases()))
def test_job_matches_reference_sql(spark, sf0001, module, job, constant):
    mod = importlib.import_module(f"panelforge.plans.{module}")
    same_rows(getattr(mod, job)(spark, sf0001), sf0001, getattr(mod, constant))


@pytest.mark.parametrize("job", ["weekly_momentum_baskets", "history_source_reconcile", "daily_market_breadth"])
def test_odd_tables_match_reference_sql(spark, data_dir, job):
    folder = str(data_dir / "odd")
    for module in MODULES:
        mod = importlib.import_module(f"panelforge.plans.{module}")
        if hasattr(mod, job) and hasattr(mod, job.upper() + "_SQL"):
            same_rows(getattr(mod, job)(spark, folder), folder, getattr(mod, job.upper() + "_SQL"))
            return
    raise AssertionError(f"no reference SQL for {job}")
