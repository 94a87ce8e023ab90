"""Two days of CDC test data for a fictional shop, small enough to verify by hand."""

from decimal import Decimal

from starloom.facts.star import wide_table
from starloom.model import (
    AFTER_UPDATE,
    BEFORE_UPDATE,
    CUSTOMER,
    INSERT,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    SUPPLIER,
    Entity,
    Star,
)
from tests.support import change, july

Feeds = dict[Entity, list[dict]]


def order(log_position: int, key: int, modified_at, customer: int, total: int) -> dict:
    return change(
        log_position,
        INSERT,
        key,
        modified_at,
        ordernumber=key,
        customerid=customer,
        totalamount=Decimal(total),
    )


def item(
    log_position: int, key: int, order_id: int, quantity: int, command: int = 2
) -> dict:
    values = {
        "orderid": order_id,
        "productid": 1,
        "unitprice": Decimal(5),
        "quantity": quantity,
    }
    return change(log_position, INSERT, key, july(1), command, **values)


def with_commit_day(day: int, feeds: Feeds) -> Feeds:
    return {
        entity: [row | {"cdc_commit_time": july(day)} for row in rows]
        for entity, rows in feeds.items()
    }


MONDAY_FEEDS: Feeds = {
    CUSTOMER: [
        change(1, INSERT, 1, july(1), firstname="Ada", city="Oslo", country="Norway")
    ],
    SUPPLIER: [
        change(2, INSERT, 1, july(1), companyname="North"),
        change(3, INSERT, 2, july(1), companyname="South"),
    ],
    PRODUCT: [change(4, INSERT, 1, july(1), productname="Tea", supplierid=1)],
    ORDER: [order(5, 10, july(1, 9), customer=1, total=15)],
    ORDER_ITEM: [item(5, 100, 10, quantity=1), item(5, 101, 10, quantity=2, command=3)],
}

# The customer's city changes at the same timestamp as order 11, tea changes supplier, and order 12 has no items.
TUESDAY_FEEDS: Feeds = with_commit_day(
    2,
    {
        CUSTOMER: [
            change(
                6,
                BEFORE_UPDATE,
                1,
                july(1),
                firstname="Ada",
                city="Oslo",
                country="Norway",
            ),
            change(
                6,
                AFTER_UPDATE,
                1,
                july(2, 9),
                firstname="Ada",
                city="Bergen",
                country="Norway",
            ),
        ],
        PRODUCT: [change(7, AFTER_UPDATE, 1, july(2), productname="Tea", supplierid=2)],
        ORDER: [
            order(8, 11, july(2, 9), customer=1, total=20),
            order(9, 12, july(2, 10), customer=7, total=3),
        ],
        ORDER_ITEM: [item(8, 110, 11, quantity=4)],
    },
)
COMBINED_FEEDS: Feeds = {
    entity: rows + TUESDAY_FEEDS.get(entity, [])
    for entity, rows in MONDAY_FEEDS.items()
}

# Columns: order_id, order_item_id, amount, customer_city, company_name (supplier).
MONDAY_SALES = [(10, 100, 5, "Oslo", "North"), (10, 101, 10, "Oslo", "North")]
ALL_SALES = [
    *MONDAY_SALES,
    (11, 110, 20, "Bergen", "South"),
    (12, None, None, None, None),
]


def select_sales(star: Star):
    return wide_table(star).select(
        "order_id", "order_item_id", "amount", "customer_city", "company_name"
    )
