"""Test data for a small marketplace. All names, responses and corrupted payloads are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from marketstar.schema import PRODUCT
from marketstar.sources.tables import SCHEMAS
from tests.support import arrow_table

DAY = date(2023, 5, 15)
NAN = float("nan")

_response_ids = count(1)


def timestamp_at(hours: float, day: date = DAY) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(
        hours=hours
    )


def make_response(
    body, day: date = DAY, status: int | None = 200, hours: float = 1, **request
) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    envelope = {
        "response_id": next(_response_ids),
        "as_of": day,
        "fetched_at": timestamp_at(hours, day),
    }
    return {**envelope, **request, "http_status": status, "body": text}


def item(product_id, name="Phone", price=100, sold=1, seller=10) -> dict:
    quantity = sold if sold is None or isinstance(sold, dict) else {"value": sold}
    return {
        "id": product_id,
        "name": name,
        "price": price,
        "quantity_sold": quantity,
        "seller_id": seller,
    }


def make_listing_response(
    page_no: int, items: list, last_page=3, category=1, **envelope
) -> dict:
    body = {"paging": {"last_page": last_page}, "data": items}
    return make_response(body, category=category, page_no=page_no, **envelope)


def make_detail_response(
    product_id: int, age=1, brand=(1, "Acme"), seller=10, **envelope
) -> dict:
    body = {
        "day_ago_created": age,
        "brand": brand and {"id": brand[0], "name": brand[1]},
        "current_seller": seller and {"id": seller},
    }
    return make_response(body, product_id=product_id, **envelope)


def make_seller_response(
    seller_id: int, name: str | None, rating=4.5, followers=5, **envelope
) -> dict:
    seller = {"name": name, "avg_rating_point": rating, "total_follower": followers}
    return make_response({"data": {"seller": seller}}, seller_id=seller_id, **envelope)


def make_product_fact(product_id: int, name="Phone", brand_id=1, **values) -> dict:
    return {
        "product_id": product_id,
        "product_name": name,
        "brand_id": brand_id,
        **values,
    }


def make_shop_row(
    shop_id: int, name: str, rating="4.5", age=10, reviews=5, followers=5
) -> tuple:
    return shop_id, name, Decimal(rating), age, reviews, followers


def make_date_row(day: date) -> tuple:
    date_id = (day - date(2018, 1, 1)).days + 1
    quarter = (day.month + 2) // 3
    return (
        date_id,
        day,
        day.day,
        day.month,
        day.year,
        f"{day:%B}",
        quarter,
        (DAY - day).days,
    )


def product_json(product_id, **values) -> dict:
    record = {
        "product_id": product_id,
        "product_name": "Phone",
        "brand_id": 1,
        **values,
    }
    return {field.wire: record.get(field.name) for field in PRODUCT.fields}


def make_message(
    topic: str, offset: int, value, hours: float = 0, partition: int = 0
) -> tuple:
    text = json.dumps(value) if isinstance(value, dict) else value
    payload = text.encode() if isinstance(text, str) else text
    return topic, partition, offset, timestamp_at(hours), None, payload


def example_crawl() -> dict[str, list]:
    """Return crawl responses for one run date, with one case per rule. Listing page 3 is missing."""
    bolt_brand = (2, "Bolt ")
    first_page = [
        item(1, "Alpha", 100, 10),
        item(2, "Alpha", 300, 30, seller=20),
        item(3, 'Máy "B", 64GB', 50, None),
        item(4, "Gamma", 70, {"value": None}, seller=None),
    ]
    second_page = [
        item(1, "Alpha", 100, 10),
        item(2, "Alpha", 310, 30, seller=20),
        item(5, "Delta", 90, 5),
        item(6, "Epsilon", 80, 7, seller=99),
        item(7, "Zeta", 60, 1),
        item(8, "Eta", 20, 40000, seller=20),
    ]
    return {
        "listing_responses": [
            make_listing_response(1, first_page),
            make_listing_response(2, second_page),
        ],
        "detail_responses": [
            make_detail_response(1, age=0),
            make_detail_response(2, age=1171, seller=20),
            make_detail_response(3, age=365, brand=bolt_brand),
            make_detail_response(4, age=5000, brand=bolt_brand, seller=None),
            make_detail_response(5, status=404),
            make_detail_response(6),
            make_detail_response(7, brand=None),
            make_detail_response(8, age=1960, brand=bolt_brand, seller=20),
        ],
        "seller_responses": [
            make_seller_response(10, "North"),
            make_seller_response(20, "South"),
            make_seller_response(30, "Unused"),
        ],
    }


def edge_case_tables() -> dict[str, list]:
    """Return the example crawl plus extra run dates and warehouse, message log and snapshot edge cases."""
    return {
        **_edge_case_crawl(),
        **_edge_case_warehouse(),
        **_edge_case_log(),
        "snapshot_lines": _edge_case_snapshot_lines(),
    }


def write_tables(output_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write all input tables as Parquet; omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _edge_case_crawl() -> dict[str, list]:
    crawl = example_crawl()
    second_run_date, failed_run_date, third_run_date = (
        DAY + timedelta(days=n) for n in (1, 2, 4)
    )
    items = [
        None,
        7,
        {"name": "no id"},
        item(1, "Alpha II", "on request", 8),
        item(2, 12, 300, 45, seller=10),
        item(3, "x" * 251, 50, 2),
        item(3, "Valid after all", 50, 3),
        item(9, " two\nlines\\ ", 5, 1, seller=30),
        item(10, "", 5, 1, seller=40),
    ]
    duplicate_response = make_listing_response(
        1, items, last_page=2, day=second_run_date
    )
    crawl["listing_responses"] += [
        make_listing_response(
            1, [item(1, "superseded")], day=second_run_date, hours=0.5
        ),
        duplicate_response,
        duplicate_response,
        make_listing_response(
            1, [item(1, "bad status")], day=second_run_date, hours=2, status=500
        ),
        make_response(
            '{"data": []} and more', second_run_date, hours=3, category=1, page_no=1
        ),
        make_response('{"data": [{"id": 1', second_run_date, category=1, page_no=2),
        make_listing_response(7, [], last_page=None, day=second_run_date, hours=30),
        make_listing_response(
            1, [item(1, "Alpha", 90, 8)], last_page=-1, category=0, day=second_run_date
        ),
        make_response(None, failed_run_date, status=None, category=1, page_no=1),
        make_response("[]", date(2017, 12, 31), category=1, page_no=1),
        make_listing_response(
            1,
            [item(1, "Alpha", None, 20), item(4, "Gamma", 70, 2)],
            last_page=1,
            day=third_run_date,
        ),
    ]
    crawl["detail_responses"] += [
        make_detail_response(
            1, age=-1, brand=(1, "ACME"), day=second_run_date, hours=13
        ),
        make_detail_response(
            2, age=1173, brand=(1, "Acme"), day=second_run_date, hours=13.001
        ),
        make_detail_response(
            3, age=None, brand=(3, "A brand name that is too long"), day=second_run_date
        ),
        make_detail_response(9, brand=(4, None), seller=30, day=second_run_date),
        make_detail_response(10, seller=40, day=second_run_date),
        make_detail_response(11, seller=50, day=second_run_date),
        make_detail_response(1, age=4, seller=60, day=third_run_date),
        make_response("<html>", third_run_date, hours=2, product_id=1),
        make_response(
            {"brand": "none", "day_ago_created": "3"}, third_run_date, product_id=4
        ),
    ]
    crawl["seller_responses"] += [
        make_seller_response(10, "South", 4.66785, None, day=second_run_date),
        make_seller_response(30, "x" * 41, day=second_run_date),
        make_seller_response(40, "West", None, day=second_run_date),
        make_seller_response(50, "West", day=second_run_date),
        make_seller_response(10, None, 4.0, 9, day=third_run_date),
        make_response({"data": None}, third_run_date, seller_id=60),
    ]
    return crawl


def _edge_case_warehouse() -> dict[str, list]:
    dates = [make_date_row(date(year, 2, 3)) for year in (2018, 2019, 2020, 2022, 2023)]
    date_id_2018, date_id_2019, date_id_2020, date_id_2022, date_id_2023 = (
        row[0] for row in dates
    )
    dates.append((1961, DAY, 15, 5, 2023, None, None, None))
    facts = [
        make_product_fact(
            1,
            "Alpha",
            1,
            price=100,
            quantity_sold=1000,
            shop_id=10,
            date_id=1961,
            rating=4.5,
        ),
        make_product_fact(
            2,
            "Alpha",
            1,
            price=301,
            quantity_sold=0,
            shop_id=20,
            date_id=date_id_2018,
            review_count=2,
            rating=4.0,
        ),
        make_product_fact(
            20,
            "alpha ",
            2,
            price=0,
            quantity_sold=550,
            shop_id=21,
            date_id=date_id_2019,
            discount_percent=100.0,
        ),
        make_product_fact(
            21,
            "Beta",
            5,
            original_price=10,
            discount=3,
            price=8,
            discount_percent=31.5,
            shop_id=10,
        ),
        make_product_fact(
            22,
            "Beta",
            6,
            price=9,
            quantity_sold=30262,
            shop_id=70,
            date_id=date_id_2022,
            rating=45.0,
        ),
        make_product_fact(23, "Gamma", 7, date_id=date_id_2020, discount_percent=-1.0),
        make_product_fact(
            24, "Orphan", 99, price=5, quantity_sold=16715, shop_id=98, date_id=97
        ),
        make_product_fact(
            25, 'a,"b"\\ 📱', 1, price=2**31, quantity_sold=40000, date_id=date_id_2023
        ),
        make_product_fact(
            10**15, "", 2, price=7, quantity_sold=-5, shop_id=98, date_id=date_id_2022
        ),
        make_product_fact(
            26,
            "Beta",
            2,
            price=9,
            quantity_sold=550,
            shop_id=20,
            date_id=date_id_2022,
            discount_percent=NAN,
        ),
    ]
    return {
        "fact_product": facts,
        "dim_brand": [
            (1, "Acme"),
            (2, "Bolt "),
            (5, "Bolt "),
            (6, "Others"),
            (7, "Zero"),
            (8, "Unused"),
        ],
        "dim_shop": [
            make_shop_row(10, "North"),
            make_shop_row(20, "South"),
            make_shop_row(21, "South", followers=None),
            make_shop_row(70, "Others"),
            make_shop_row(71, "📱" * 40, "0"),
        ],
        "dim_date": dates,
    }


def _edge_case_log() -> dict[str, list]:
    def product(
        offset: int, hours: float, product_id, partition: int = 0, **values
    ) -> tuple:
        return make_message(
            "Product", offset, product_json(product_id, **values), hours, partition
        )

    redelivered_message = product(1, 1, 1, price=100, quantity_sold=7)
    messages = [
        redelivered_message,
        redelivered_message,
        product(2, 25, "1", price=90.0, quantity_sold=NAN, brand_id=2),
        product(3, 25, 1.0, price=81, quantity_sold=9, brand_id=2),
        product(3, 25, 1, partition=1, price=100, brand_id=9, shop_id=80),
        product(7, 0.5, 1, price=200),
        product(8, 70, 1, price="unknown"),
        product(9, 71, 30, price=0, brand_id=404),
        product(10, 71, 31, price=5, shop_id=404),
        product(11, 71, 32, price=5, date_id=404, product_name=""),
        product(12, 72, None),
        product(13, 72, 33, product_name="x" * 251),
        product(14, 72, 34, product_name=None, price=1.5),
        make_message("Product", 15, None),
        make_message("Product", 16, b""),
        make_message("Product", 17, b'{"product_name": "\xe9\xff"}'),
        make_message("Product", 18, '{"productID": 35'),
        make_message("Product", 19, "[]"),
        make_message("Brand", 0, {"brandID": 9, "brand_name": "Late", "extra": 1}, 80),
        make_message("Brand", 1, {"brandID": 1, "brand_name": "Acme Inc"}, 2),
        make_message("Brand", 2, {"brandID": 1, "BRAND_NAME": "wrong key"}, 3),
        make_message(
            "Shop",
            5,
            {"Shop_ID": 80, "shopName": "New", "avg_rating_point": 4.00005},
            3,
        ),
        make_message(
            "Shop",
            6,
            {"Shop_ID": 10, "shopName": "Big", "avg_rating_point": 9999.99995},
            3,
        ),
        make_message(
            "Date",
            0,
            {"dateID": 5, "date": "2023-02-29", "day": 1, "month": 1, "year": 1},
        ),
        make_message(
            "Date",
            1,
            {"dateID": 1961, "date": "2023-05-15", "day": 15, "month": 5, "year": 2023},
        ),
        make_message("product", 0, "stray"),
    ]
    positions = [
        ("Product", 0, 1),
        ("Product", 0, 1),
        ("Product", 0, 5),
        ("Product", 0, 99),
    ]
    positions += [("Product", None, None), ("Product", 0, None), ("Lost", 3, 1)]
    receipts = [
        (receipt_id, topic, timestamp_at(0), partition, offset, None)
        for receipt_id, (topic, partition, offset) in enumerate(positions)
    ]
    return {"topic_messages": messages, "send_receipts": receipts}


def _edge_case_snapshot_lines() -> list[tuple]:
    lines_by_file = {
        (1, "Product.csv"): [
            "1,Alpha,1,,,100,,4.5,,1000.0,10.0,1961\r",
            "1,Alpha,1,,,100.0,,4.50,,1000,10,1961",
            "1,Alpha,1,,,101,,,,,,",
            '40," a,""b""\\ ",1,2147483648,,5,NaN,four,32768,-32768,,',
            '41," a,""b""\\ ",1,,,5,NaN,,,,,',
            "\r",
            "42,short",
            "43,long,1,,,,,,,,,,",
            f"NaN,{'x' * 251},,,,1.5,,,,,100000000000000000000,",
            "2,Alpha,1,,,1,,,,,,",
        ],
        (2, "Product.csv"): ["2,Newer,1,,,2,,,,,,", "2,Newer too,1,,,3,,,,,,"],
        (1, "Brand.csv"): ["1,Acme", "10000000000,NaN", ",", '3,""', "4, "],
        (1, "Shop.csv"): [
            "10,North,4.66785,1.0,,",
            "11,Huge,9999.99995,3000000000,,",
            "12,No rating,NaN,,,",
        ],
        (1, "Date.csv"): [
            "1,2018-01-01,1,1,2018,January,1,5",
            "2,2018-02-30,1,1,,x,40000,",
            "3,2018-1-3,,,,,,",
        ],
        (1, "Notes.csv"): ["1,ignored"],
    }
    line_ids = count(1)
    return [
        (next(line_ids), snapshot_id, file_name, line_no, text)
        for (snapshot_id, file_name), lines in lines_by_file.items()
        for line_no, text in enumerate(["header", *lines], 1)
    ]
