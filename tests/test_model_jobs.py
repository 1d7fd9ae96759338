"""Training, scoring and standardising jobs against a plain computation on their feature rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from kerbside import jobs
from kerbside.plans import features as fx
from kerbside.plans.tables import CleanTables
from kerbside.schemas import FEATURES, TARGET


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return CleanTables.from_landing(spark, small_dir)


def arrays(rows):
    table = np.array([[float(value) for value in r] for r in rows.select(*FEATURES, TARGET).collect()])
    return table[:, :-1], table[:, -1]


def test_standardised_features(spark, small_dir, tables):
    x, y = arrays(fx.feature_matrix(tables))
    spread = x.std(0)
    expected = np.column_stack([(x - x.mean(0)) / np.where(spread > 0, spread, 1), y])
    found = np.column_stack(arrays(jobs.standardize_features(spark, small_dir)))
    order = lambda table: table[np.lexsort(np.round(table, 6).T)]
    assert np.allclose(order(found), order(expected), atol=1e-6)
