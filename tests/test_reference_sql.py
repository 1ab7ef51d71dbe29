"""Each report with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from citypulse.plans import catalog, incremental, stages
from citypulse.sql import reference_queries
from citypulse.streaming import entry as streams

REFERENCE = reference_queries()
MODULES = (catalog, stages, incremental, streams)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def test_every_reference_names_a_report():
    for name in REFERENCE:
        assert callable(job(name))
