"""Jobs whose result plain SQL states exactly, checked against DuckDB on the landed tables."""

from __future__ import annotations

import os

import pytest

from siteplan.plans import queries as q
from siteplan.plans.reference_sql import ORACLES

from .compare import diff, duck_rows

TABLES = ["map_nodes", "map_ways", "store_sites", "competitor_sites", "store_sales", "zone_bounds",
          "state_bounds", "census_responses", "router_responses"]


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    df = getattr(q, name)(spark, folder)
    cols, expected = duck_rows(folder, ORACLES[name], TABLES)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = df.collect()
    missing, extra = diff(got, expected)
    assert not missing and not extra, (missing, extra)
