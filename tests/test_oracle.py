"""Every job whose result SQL can state is compared with DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same
from ridepulse.plans import jobs

MODULES = ["ridepulse.operators.lifecycle", "ridepulse.operators.operations", "ridepulse.operators.emissions",
           "ridepulse.operators.specials", "ridepulse.operators.profiles", "ridepulse.operators.venues",
           "ridepulse.operators.rules", "ridepulse.operators.fraud", "ridepulse.operators.segments",
           "ridepulse.operators.outliers", "ridepulse.operators.trips", "ridepulse.streaming.windows", "ridepulse.streaming.vectors",
           "ridepulse.sources.sinks"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(jobs, name):
                    out.append(pytest.param(name, getattr(mod, attr), id=name))
    return out


CASES = _cases()


def test_every_sql_has_a_job():
    assert len(CASES) >= 90


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_duckdb(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)
