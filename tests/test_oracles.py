"""Each job with a DuckDB statement of its result returns exactly that result."""

import importlib

import pytest

from frames import assert_same

MODULES = ["cars", "ranges", "corpus", "filters", "inbound", "features"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"textsift.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_DUCKDB") and hasattr(mod, name[: -len("_DUCKDB")].lower()):
                yield pytest.param(mod, name, id=name[: -len("_DUCKDB")].lower())


@pytest.mark.parametrize("mod,const", list(_cases()))
def test_matches_duckdb(spark, sf001, mod, const):
    job = getattr(mod, const[: -len("_DUCKDB")].lower())
    assert_same(job(spark, sf001), sf001, getattr(mod, const), digits=7)


@pytest.mark.parametrize("mod,const", list(_cases()))
def test_matches_duckdb_on_odd_rows(spark, odd, mod, const):
    """The same agreement on the small tables with nulls, repeated rows and shuffled order."""
    job = getattr(mod, const[: -len("_DUCKDB")].lower())
    assert_same(job(spark, odd), odd, getattr(mod, const), digits=7)
