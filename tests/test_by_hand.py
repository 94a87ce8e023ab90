"""Tests for reports and feed audits against hand-computed results on a small synthetic dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starloom.model import AFTER_UPDATE, BEFORE_UPDATE, DELETE, INSERT, OPEN_END
from starloom.plans import feeds, reports
from tests.dirty_data import write_tables
from tests.support import assert_same_rows, change, july

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def version(dimkey: int, start_month: int = 1, **values) -> dict:
    return {
        "dimkey": dimkey,
        "start_date": datetime(2023, start_month, 1),
        "end_date": OPEN_END,
    } | values


def make_fact_row(
    order: int,
    month_day: str,
    customer_key: int,
    product_key: int,
    supplier_key: int,
    quantity: int,
    amount: int,
) -> dict:
    foreign_keys = {
        "customerkey": customer_key,
        "productkey": product_key,
        "supplierkey": supplier_key,
        "datekey": f"2024{month_day}",
    }
    return {
        "factkey": product_key,
        "order_id": order,
        "quantity": quantity,
        "amount": Decimal(amount),
    } | foreign_keys


def make_item_change(
    log_position: int, operation: int, key: int, quantity: int, order: int = 50
) -> dict:
    values = {
        "orderid": order,
        "productid": 1,
        "unitprice": Decimal(5),
        "quantity": quantity,
    }
    return change(log_position, operation, key, july(1), **values)


# Customer 1 and product 1 (tea) each have two versions. The product moves from supplier 1 to supplier 2.
TABLES = {
    "stored_dim_customer": [
        version(1, customer_id=1, country="Peru"),
        version(2, 6, customer_id=1, country=" PERU"),
        version(3, customer_id=2),
    ],
    "stored_dim_product": [
        version(1, product_id=1, product_name="Tee", supplier_id=1),
        version(2, 6, product_id=1, product_name="Tea", supplier_id=2),
        version(3, product_id=2, product_name="Jam", supplier_id=2),
        version(4, product_id=3, product_name="Oil", supplier_id=2),
    ],
    "stored_dim_supplier": [
        version(1, supplier_id=1, country="Chad"),
        version(2, supplier_id=2, country="Chad"),
    ],
    "stored_fact": [
        make_fact_row(1, "0126", 1, 1, 1, 1, 40),
        make_fact_row(1, "0126", 1, 3, 2, 1, 5),
        make_fact_row(2, "0201", 2, 2, 2, 2, 30),
        make_fact_row(2, "0201", 2, 3, 2, 1, 5),
        make_fact_row(3, "0202", 3, 2, 2, 4, 10),
        make_fact_row(3, "0202", 3, 3, 2, 1, 5),
        make_fact_row(4, "0202", 3, 4, 2, 1, 5),
    ],
    "customer_ct": [
        change(1, INSERT, 1, july(1), city="Lima"),
        change(2, BEFORE_UPDATE, 1, july(1), city="Lima"),
        *[change(2, AFTER_UPDATE, 1, datetime(2024, 6, 1), city="lima", phone="")] * 2,
        change(3, AFTER_UPDATE, 2, city="unpaired"),
        change(4, DELETE, 2),
    ],
    "order_ct": [change(5, INSERT, 50, july(1), customerid=9, totalamount=Decimal(30))],
    "order_item_ct": [
        make_item_change(5, INSERT, 1, 1),
        make_item_change(6, BEFORE_UPDATE, 1, 2),
        make_item_change(6, AFTER_UPDATE, 1, 3),
        make_item_change(7, DELETE, 2, 1),
        make_item_change(8, AFTER_UPDATE, 2, 1, order=51),
    ],
}

EXPECTED = {
    reports.abc_classes: [
        (1, 1, 80, 80, "A"),
        (2, 2, 15, 95, "B"),
        (3, 3, 5, 100, "C"),
    ],
    reports.bought_together: [(1, 2, 3, 3, 3, 4 / 3)],
    reports.as_was_and_as_is: [(1, 40, 0, 40, 0), (2, 60, 100, 0, 40)],
    reports.cohort_retention: [
        (JANUARY, 0, 1, 1, 45, 1.0),
        (JANUARY, 1, 1, 1, 35, 1.0),
        (FEBRUARY, 0, 1, 1, 20, 1.0),
    ],
    reports.rfm_scores: [
        (1, FEBRUARY, 2, 80, 1, 1, 3),
        (2, date(2024, 2, 2), 2, 20, 3, 1, 1),
    ],
    reports.supplier_growth: [
        (1, JANUARY, 1, 40, 0, 0, None, 40 / 45),
        (2, JANUARY, 1, 5, 0, 0, None, 5 / 45),
        (2, FEBRUARY, 3, 55, 5, 0, 10.0, 1.0),
    ],
    reports.running_sales: [
        (1, date(2024, 1, 26), 1, 1, 1, 40),
        (1, date(2024, 2, 1), 2, 3, 3, 70),
        (1, date(2024, 2, 2), 4, 6, 7, 80),
        (2, date(2024, 1, 26), 1, 1, 1, 5),
        (2, date(2024, 2, 1), 1, 2, 2, 10),
        (2, date(2024, 2, 2), 1, 2, 3, 15),
        (3, date(2024, 2, 2), 1, 1, 1, 5),
    ],
    reports.country_cube: [
        ("peru", "chad", 4, 2, 1, 80),
        ("unknown", "chad", 3, 2, 1, 20),
        ("peru", None, 4, 2, 1, 80),
        ("unknown", None, 3, 2, 1, 20),
        (None, "chad", 7, 4, 2, 100),
        (None, None, 7, 4, 2, 100),
    ],
    reports.best_sellers: [
        ("2024-1", "Peru", 1, 1, "Tea", 40, 1),
        ("2024-1", "Peru", 2, 2, "Jam", 5, 1),
        ("2024-1", " PERU", 1, 1, "Tea", 30, 2),
        ("2024-1", " PERU", 2, 2, "Jam", 5, 1),
        ("2024-1", None, 1, 1, "Tea", 10, 4),
        ("2024-1", None, 2, 2, "Jam", 5, 1),
        ("2024-1", None, 3, 3, "Oil", 5, 1),
    ],
    feeds.customer_column_changes: [
        (f"0x{2:020x}", 1, 1, july(1), "city", "Lima", "lima"),
        (f"0x{2:020x}", 1, 1, july(1), "phone", None, ""),
    ],
    feeds.item_sequence_faults: [
        (1, f"0x{6:020x}", 1, BEFORE_UPDATE, "image_mismatch"),
        (2, f"0x{8:020x}", 1, AFTER_UPDATE, "no_before_image"),
        (2, f"0x{8:020x}", 1, AFTER_UPDATE, "change_after_delete"),
    ],
    feeds.feed_health: [
        ("customer_ct", july(1).date(), 5, 1, 1, 3, 1, 1, 1),
        ("order_ct", july(1).date(), 1, 0, 0, 1, 0, 0, 0),
        ("order_item_ct", july(1).date(), 5, 0, 1, 3, 0, 0, 0),
    ],
    feeds.unbalanced_orders: [(50, 30, 1, 15, 15)],
    feeds.orphans: [("customer", 9, 1, july(1), None), ("order", 51, 1, july(1), None)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by-hand"), TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_results(spark, folder, job):
    assert_same_rows(job(spark, folder), EXPECTED[job])
