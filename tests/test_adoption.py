"""Tests for migrating legacy tables with floating-point amounts, string IDs and mislabelled keys."""

from dataclasses import replace
from decimal import Decimal

import pytest

from starloom.model import CUSTOMER, OPEN_END, SUPPLIER
from starloom.warehouse.adoption import LegacyConfig, adopt
from starloom.warehouse.journal import BatchConflict
from tests.support import make_df, july

LEGACY_PRODUCT = """dimkey int, product_id string, product_name string, supplier_id string, unit_price double,
    package string, is_discontinued boolean, start_date timestamp_ntz, end_date timestamp_ntz"""
LEGACY_FACT = """factkey long, order_id int, order_item_id int, order_number int, unit_price float, quantity int,
    amount double, total_amount double, datekey string, customerkey long, productkey long, supplierkey string"""
TOTAL = Decimal("9999999999999.99")


@pytest.fixture
def legacy(spark, tmp_path) -> LegacyConfig:
    validity_period = {"start_date": july(1), "end_date": OPEN_END}
    fact_row = (7, 1, 2, 3, 1.1, 3, 1.1 * 3, float(TOTAL), "11", 22, 33, "20240701")
    tables = {
        "dimcustomer": make_df(
            spark,
            CUSTOMER.dimension_schema,
            [{"dimkey": 11, "customer_id": 1} | validity_period],
        ),
        "dimproduct": make_df(
            spark,
            LEGACY_PRODUCT,
            [(22, "1", "Tea", "2", 1.1, None, None, *validity_period.values())],
        ),
        "dimsupplier": make_df(
            spark,
            SUPPLIER.dimension_schema,
            [{"dimkey": 33, "supplier_id": 2} | validity_period],
        ),
        "factorderitem": make_df(spark, LEGACY_FACT, [fact_row]),
    }
    config = LegacyConfig(str(tmp_path / "legacy"), "orc")
    for name, df in tables.items():
        df.write.orc(config.location(name))
    return config


def test_adopt_rejects_warehouse_with_existing_batches(warehouse, legacy):
    warehouse.journal.finish(warehouse.journal.begin("monday"))
    with pytest.raises(BatchConflict, match="without batches"):
        adopt(warehouse, legacy)
