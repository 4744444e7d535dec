"""Every query with reference SQL returns what the SQL states, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_matches_sql
from tillroll.plans import queries
from tillroll.plans.sql import reference_sql, reference_sql_names

# Query name to entry point, where the two names differ.
ENTRY_POINTS = {"read_store_revenue": queries.read_store_revenue_lines}

ORDERED = {"price_curve_by_minute", "price_curve_by_hour"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    run = ENTRY_POINTS.get(name) or getattr(queries, name)
    assert_matches_sql(run(spark, root), root, reference_sql(name), ordered=name in ORDERED)
