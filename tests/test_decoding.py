"""Decoding records from messages, CSV lines and responses. All corrupted input is synthetic."""

import csv
import io
import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketstar.operators.records import select_records_of_type
from marketstar.schema import BRAND, DATE, PRODUCT, SHOP
from marketstar.sources.kafka import from_kafka, to_kafka
from marketstar.sources.messages import decode_delimited, decode_json, encode
from marketstar.sources.responses import (
    DETAILS,
    LISTINGS,
    parse_listing_items,
    parse_responses,
    get_current_shop_profiles,
)
from marketstar.sources.snapshots import csv_writer, read_csv
from marketstar.sources.tables import SCHEMAS
from tests.market import (
    timestamp_at,
    item,
    make_message,
    make_listing_response,
    make_seller_response,
    make_response,
)
from tests.support import rows, table

few_examples = settings(
    max_examples=8, deadline=None, suppress_health_check=list(HealthCheck)
)

names = st.text(
    st.characters(codec="utf-8") | st.sampled_from('",\\ \r\n#'),
    min_size=1,
    max_size=20,
)
longs = st.integers(-(2**63), 2**63 - 1)
doubles = st.floats(allow_nan=False, allow_infinity=False)
products = st.lists(
    st.tuples(
        longs,
        names,
        longs,
        *[
            st.none() | strategy
            for strategy in [longs] * 3 + [doubles] * 2 + [longs] * 4
        ],
    ),
    min_size=1,
    max_size=40,
)
edge_case_names = [
    " a ",
    '"',
    '""',
    "a,b",
    "\\",
    'x\\"',
    "\r",
    "a\r\nb\n",
    "#",
    "NaN",
    "12",
    "[a]",
]
edge_case_names += ["\0", "\n\0", 'a,\0"\0b', "📱"]
edge_case_products = [
    (
        2**63 - 1,
        name,
        -(2**63),
        2**53 + 1,
        0,
        None,
        1e-300,
        1.0e22,
        None,
        None,
        None,
        None,
    )
    for name in edge_case_names
]


def decode_payloads(spark, topic, payloads, *columns, decode=decode_json):
    messages = [
        make_message(topic, offset, payload) for offset, payload in enumerate(payloads)
    ]
    decoded_df = decode(table(spark, SCHEMAS["topic_messages"], messages))
    return [row[1:] for row in rows(decoded_df, "msg_offset", *columns)]


def test_reject_reason_is_the_first_validation_failure(spark):
    cases = [
        ('{"brandID": 1, "brand_name": "a"}', None),
        (' {"brand_name": "", "x": [{"y": NaN}], "brandID": 1}\n', None),
        ('{"brandID": 0, "brandID": 1, "brand_name": "Infinity"}', None),
        (json.dumps({"brandID": 1, "brand_name": "📱" * 20}), None),
        (None, "no_payload"),
        (b"", "no_payload"),
        (b'{"brandID": 1, "brand_name": "\xff"}', "bad_encoding"),
        (" ", "bad_json"),
        ("null", "bad_json"),
        ('[{"brandID": 1, "brand_name": "a"}]', "bad_json"),
        ('{"brandID": 1, "brand_name": "a"} x', "bad_json"),
        ('{"brandID": 1, "brand_name": "a"}]}', "bad_json"),
        ('{"brandID": 1, "brand_name": "a"},{}', "bad_json"),
        ('{"brandID": 1, "brand_name": "a"}],"closed":true} junk', "bad_json"),
        ('{"brandID": 1, "brand_name": "a"},{}],"more":[{}', "bad_json"),
        ('{"brandID": 01, "brand_name": "a"}', "bad_json"),
        ('{"brandID": 1., "brand_name": "a"}', "bad_json"),
        ('{"brandID": 1, "brand_name": "a",}', "bad_json"),
        ("{'brandID': 1, 'brand_name': 'a'}", "bad_json"),
        ('{"brandID": Infinity, "brand_name": "a"}', "bad_json"),
        ('{"brandID": 1, "brand_name": "a", "x": -Infinity}', "bad_json"),
        ('{"brandID": true, "brand_name": null}', "bad_type"),
        ('{"brandID": "", "brand_name": "a"}', "bad_type"),
        ('{"brandID": 1, "brand_name": 12}', "bad_type"),
        ('{"brandID": 1, "brand_name": {"a": 1}}', "bad_type"),
        ("{}", "missing_value"),
        ('{"brandID": NaN, "brand_name": "a"}', "missing_value"),
        ('{"brandid": 1, "brand_name": "a"}', "missing_value"),
        ('{"brandID": "1", "brand_name": null}', "missing_value"),
        (json.dumps({"brandID": 1, "brand_name": " " * 21}), "too_long"),
    ]
    payloads = [payload for payload, _ in cases]
    reasons = [
        reason for (reason,) in decode_payloads(spark, "Brand", payloads, "reason")
    ]
    assert list(zip(payloads, reasons)) == cases


def test_integer_fields_accept_any_exact_decimal_notation(spark):
    valid = {
        "790": 790,
        "790.0": 790,
        '"790.00"': 790,
        "7.9e2": 790,
        "-0.0": 0,
        "12345678901.0": 12345678901,
        "9007199254740993": 2**53 + 1,
        "9007199254740993.0": 2**53 + 1,
        "9.007199254740993e15": 2**53 + 1,
        "7900e-1": 790,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "790.5",
        "123456789012345.001",
        "1.0000000000000000000001",
        "10000000000000000000001e-22",
        "1e-30",
        "9223372036854775808",
        "1e400",
        '" 1"',
        '"1,000"',
        '"0x1F"',
        '"1d"',
    ]
    payloads = [
        f'{{"brandID": {text}, "brand_name": "a"}}' for text in [*valid, *invalid]
    ]
    expected = [(value, None) for value in valid.values()] + [(None, "bad_type")] * len(
        invalid
    )
    assert decode_payloads(spark, "Brand", payloads, "brand_id", "reason") == expected


def test_name_resembling_a_numeric_field_is_preserved(spark):
    name = '"brandID": 1.5'
    assert decode_payloads(
        spark, "Brand", [{"brandID": 1, "brand_name": name}], "brand_name"
    ) == [(name,)]


def test_ratings_round_half_up_and_overflow_to_null(spark):
    ratings = ["4.66785", '"4.66784"', "-0.00005", "9999.99994", "9999.99995"]
    payloads = [
        f'{{"Shop_ID": 1, "shopName": "a", "avg_rating_point": {r}}}' for r in ratings
    ]
    expected = [
        Decimal("4.6679"),
        Decimal("4.6678"),
        Decimal("-0.0001"),
        Decimal("9999.9999"),
        None,
    ]
    assert [
        value
        for (value,) in decode_payloads(spark, "Shop", payloads, "avg_rating_point")
    ] == expected


def test_dates_must_be_valid_and_in_strict_iso_format(spark):
    days = [
        "2020-02-29",
        "2021-02-29",
        "2020-2-9",
        "2020-02-29 00:00",
        "2020-02-29\n",
        "2020",
    ]
    payloads = [
        {"dateID": 1, "date": day, "day": 1, "month": 1, "year": 1} for day in days
    ]
    expected = [(date(2020, 2, 29), None)] + [(None, "bad_type")] * 5
    assert decode_payloads(spark, "Date", payloads, "cal_date", "reason") == expected


def test_field_from_another_record_type_is_ignored(spark):
    payload = {"brandID": 1, "brand_name": "a", "price": "free"}
    assert decode_payloads(spark, "Brand", [payload], "price", "reason") == [
        (None, None)
    ]


def test_delimited_payloads_are_parsed_by_position(spark):
    payloads = [
        '1.0,"a,""b"""',
        "1",
        "1,a,",
        "x,a",
        "1,",
        None,
        b"1,\xff",
        "1," + "," * 30_000,
    ]
    assert decode_payloads(
        spark, "Brand", payloads, "brand_name", "reason", decode=decode_delimited
    ) == [
        ('a,"b"', None),
        (None, "malformed"),
        (None, "malformed"),
        ("a", "bad_type"),
        (None, "missing_value"),
        (None, "no_payload"),
        (None, "bad_encoding"),
        (None, "malformed"),
    ]


def test_very_long_lines_are_validated_by_field(spark):
    commas = "," * 30_000
    payloads = [
        f'1,"{commas}"',
        "1," + "x" * 30_000,
        f'1,a"{commas}"',
        f'1,"a"b{commas}',
    ]
    reasons = decode_payloads(
        spark, "Brand", payloads, "reason", decode=decode_delimited
    )
    assert reasons == [("too_long",), ("too_long",), ("malformed",), ("malformed",)]


@pytest.mark.parametrize("length", [0, 300, 21_000])
def test_quoting_rules_are_independent_of_line_length(spark, length):
    payloads = [line + "x" * length for line in ('1,"ab"cd', '1,"ab', '1,a"b')]
    reasons = decode_payloads(
        spark, "Brand", payloads, "reason", decode=decode_delimited
    )
    assert reasons == [
        ("malformed",),
        ("malformed",),
        ("too_long" if length else None,),
    ]


@few_examples
@given(products)
@example(edge_case_products)
def test_json_round_trip(spark, records):
    encoded_df = encode(
        table(spark, PRODUCT.schema, records), PRODUCT, F.lit(timestamp_at(0)), F.lit(0)
    )
    decoded_df = decode_json(encoded_df).where("reason IS NULL")
    assert rows(select_records_of_type(decoded_df, PRODUCT)) == rows(
        table(spark, PRODUCT.schema, records)
    )


@few_examples
@given(products)
@example(edge_case_products)
def test_csv_round_trip(spark, tmp_path, records):
    products_df = table(spark, PRODUCT.schema, records)
    csv_writer(products_df, PRODUCT).mode("overwrite").save(f"{tmp_path}/out")
    assert rows(read_csv(spark, f"{tmp_path}/out", PRODUCT)) == rows(products_df)


@few_examples
@given(st.lists(names, min_size=1, max_size=40))
@example(edge_case_names)
def test_python_csv_writer_output_round_trips(spark, brand_names):
    def to_csv_line(name: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow([1, name])
        return buffer.getvalue().removesuffix("\r\n")

    actual = decode_payloads(
        spark,
        "Brand",
        map(to_csv_line, brand_names),
        "brand_name",
        decode=decode_delimited,
    )
    assert [name for (name,) in actual] == brand_names


@pytest.mark.parametrize(
    "kind", [PRODUCT, BRAND, SHOP, DATE], ids=lambda kind: kind.topic
)
def test_encoded_messages_include_null_fields(spark, kind):
    encoded_df = encode(
        table(spark, kind.schema, [{}]), kind, F.lit(timestamp_at(0)), F.lit(0)
    )
    assert json.loads(encoded_df.first().msg_value) == {
        field.wire: None for field in kind.fields
    }


def test_kafka_header_preserves_message_time(spark):
    sent_df = encode(
        table(spark, BRAND.schema, [(1, "a")]), BRAND, F.lit(timestamp_at(5)), F.lit(0)
    )
    sent_df = sent_df.withColumns(
        {"day": F.lit("2023-05-15"), "attempt": F.lit(1), "send_no": F.lit(1)}
    )
    assert to_kafka(sent_df.union(sent_df)).count() == 2
    broker_metadata = {
        "partition": F.lit(2),
        "offset": F.lit(7),
        "timestamp": F.lit(timestamp_at(9)),
    }
    kafka_df = to_kafka(sent_df).withColumns(broker_metadata)
    received_df = decode_json(from_kafka(kafka_df))
    assert rows(received_df, "msg_time", "msg_key", "brand_name") == [
        (timestamp_at(5), b"1", "a")
    ]
    no_headers_df = kafka_df.withColumn("headers", F.slice("headers", 1, 0))
    assert rows(from_kafka(no_headers_df), "msg_time") == [(timestamp_at(9),)]


def test_usable_response_requires_valid_json_object_and_status_200(spark):
    valid = ["{}", ' {"a": 1, "a": 2} ', '{"brand": 5, "day_ago_created": {"x": []}}']
    invalid = [
        None,
        "",
        "[]",
        "null",
        "{} {}",
        '{"a": NaN}',
        '{"brand": {"id": tru}, "a": 1}',
        '{"a": 1',
        '{"a": 1}],"closed":true} junk',
    ]
    responses = [
        make_response(body, product_id=n) for n, body in enumerate(valid + invalid)
    ]
    responses += [
        make_response("{}", status=status, product_id=99) for status in (None, 500)
    ]
    parsed_df = parse_responses(
        table(spark, SCHEMAS["detail_responses"], responses), DETAILS
    )
    assert rows(parsed_df.where("usable"), "product_id") == [(0,), (1,), (2,)]


def test_type_mismatch_does_not_affect_other_fields_or_items(spark):
    elements = [
        item(1, 5, "free", {"value": "many"}),
        "text",
        [item(9)],
        {**item(2, "Two"), "quantity_sold": 4, "seller_id": {"id": 1}},
        item("three"),
        item(4, "Four", 7, None),
    ]
    body = json.dumps({"data": elements, "paging": {"last_page": 6}})
    responses_df = table(
        spark,
        SCHEMAS["listing_responses"],
        [make_response(body, category=1, page_no=1)],
    )
    columns = (
        "item_position",
        "product_id",
        "product_name",
        "price",
        "quantity_sold",
        "shop_id",
    )
    assert rows(parse_listing_items(responses_df), *columns) == [
        (0, 1, None, None, None, 10),
        (3, 2, "Two", 100, 0, None),
        (5, 4, "Four", 7, 0, 10),
    ]
    assert rows(parse_responses(responses_df, LISTINGS), "last_page") == [(6,)]


def test_latest_response_is_selected_by_fetch_time_then_ingestion_order(spark):
    responses = [
        make_listing_response(1, [item(n)], hours=hours)
        for n, hours in enumerate([3, 3, 2])
    ]
    items_df = parse_listing_items(
        table(spark, SCHEMAS["listing_responses"], responses)
    )
    assert rows(items_df, "product_id") == [(1,)]


def test_profile_with_invalid_rating_is_retained(spark):
    ratings = [123456, "good", "4,5", "4.5", 4.66785, 4]
    responses = [
        make_seller_response(n, "a", rating) for n, rating in enumerate(ratings)
    ]
    profiles = rows(
        get_current_shop_profiles(table(spark, SCHEMAS["seller_responses"], responses))
    )
    assert [row[3] for row in profiles] == [
        None,
        None,
        None,
        None,
        Decimal("4.6679"),
        4,
    ]


def test_response_body_supports_very_long_strings(spark):
    responses = [make_listing_response(1, [item(1, price="x" * 20_100_000), item(2)])]
    items_df = parse_listing_items(
        table(spark, SCHEMAS["listing_responses"], responses)
    )
    assert rows(items_df, "product_id", "price") == [(1, None), (2, 100)]
