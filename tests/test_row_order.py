"""Jobs that promise an order return their rows in it."""

from __future__ import annotations

import pytest

from driftsync.jobs import catalog
from tests.conftest import data_dir

PAIR = ["table_schema", "table_name"]
ORDERS = {
    catalog.catalog_tables: PAIR,
    catalog.missing_tables: PAIR,
    catalog.table_pairs_from_columns: PAIR,
    catalog.catalog_columns: [*PAIR, "ordinal_position"],
    catalog.dest_catalog_columns: [*PAIR, "ordinal_position"],
}


@pytest.mark.parametrize("job", ORDERS, ids=lambda job: job.__name__)
def test_rows_come_in_binary_order(spark, job):
    rows = [tuple(v.encode() if isinstance(v, str) else v for v in r) for r in job(spark, data_dir("sf0.1")).select(*ORDERS[job]).collect()]
    assert len(rows) > 1 and rows == sorted(rows)
