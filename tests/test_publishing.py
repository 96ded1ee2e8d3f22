"""Tests for corrections, receipts and recovery, using file topics and a fake Kafka broker."""

import json
import re
from collections import defaultdict
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketstar.jobs import daily, snapshots
from marketstar.queries.snapshots import publish_with_receipts
from marketstar.schema import BRAND
from marketstar.scratch import materialize
from marketstar.sources import offsets
from marketstar.sources.files import exists
from marketstar.sources.kafka import KafkaTopics, to_kafka
from marketstar.sources.messages import decode_json, encode
from marketstar.sources.publishing import Outbox, PublishError
from marketstar.sources.tables import read_table
from marketstar.sources.topics import FileTopics
from tests.market import (
    DAY,
    timestamp_at,
    make_detail_response,
    item,
    make_message,
    make_listing_response,
)
from tests.support import (
    assert_same_rows,
    make_crawl,
    get_query_plan,
    rows,
    settings,
    run_reference_query,
    table,
)

NEXT_DAY = DAY + timedelta(days=1)


class FakeKafkaBroker(KafkaTopics):
    """In-memory Kafka broker that accepts reader options in the format of Spark's Kafka source."""

    def __init__(self, spark, journal: str, log: dict):
        super().__init__(spark, "broker.example:9092", journal)
        self.log = log
        self.reads = []
        self.most = None
        self.error = None

    def ends(self, topics):
        return {t: {str(p): len(self.log[t, p]) for p in range(2)} for t in topics}

    def send(self, messages, sends):
        for row in to_kafka(messages).collect()[: self.most]:
            self.log[row.topic, int(row.key or 0) % 2].append(row)
        if self.error:
            raise self.error

    def _load(self, options):
        self.reads.append(options)
        records = [
            (topic, int(partition), offset, None, row.key, row.value, row.headers)
            for topic, start_offsets in json.loads(options["startingOffsets"]).items()
            for partition, start in start_offsets.items()
            for offset, row in list(enumerate(self.log[topic, int(partition)]))[start:]
        ]
        return self.spark.createDataFrame(
            records,
            "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY,"
            " value BINARY, headers ARRAY<STRUCT<key: STRING, value: BINARY>>",
        )


class RejectingPublisher(FileTopics):
    """Reject sends for the (topic, day) pairs in `units` and record accepted topics in `taken`."""

    def __init__(self, spark, folder: str, *units):
        super().__init__(spark, folder)
        self.units = {(topic, str(day)) for topic, day in units}
        self.taken = []

    def send(self, messages, sends):
        if any(send.unit in self.units for send in sends):
            raise ConnectionError("made-up outage")
        super().send(messages, sends)
        self.taken.append([send.topic for send in sends])


def brands(spark, records, day=DAY):
    """Encode records as Brand messages in input order, numbering their origins from 100."""
    df = table(
        spark,
        f"{BRAND.schema}, n BIGINT",
        [(*r, n) for n, r in enumerate(records, 100)],
    )
    return encode(df, BRAND, F.lit(timestamp_at(0, day)), F.col("n"), origin="n")


def make_listing_crawl(spark, pages, product_ids, days=(DAY,)):
    details = [make_detail_response(n, day=day) for n in product_ids for day in days]
    return make_crawl(spark, {"listing_responses": pages, "detail_responses": details})


@given(st.lists(st.integers(0, 9), min_size=1, max_size=12), st.integers(0, 60))
def test_each_message_goes_to_partition_with_lowest_end_offset(
    end_offsets, message_count
):
    initial_offsets = {str(partition): end for partition, end in enumerate(end_offsets)}
    for _ in range(message_count):
        end_offsets[end_offsets.index(min(end_offsets))] += 1
    assert (
        list(offsets.advance_end_offsets(initial_offsets, message_count).values())
        == end_offsets
    )


def test_detects_changes_to_duplicate_and_null_key_messages(spark, tmp_path):
    publisher = FileTopics(spark, str(tmp_path)).publisher
    for records, expected_due in [
        ([(1, "a"), (1, "a"), (None, "x"), (2, "c")], 4),
        ([(1, "b"), (1, "b"), (None, "x"), (2, "c")], 2),
        ([(1, "b"), (1, "b"), (None, "y"), (2, "c")], 1),
    ]:
        assert [send.due for send in publisher.publish(brands(spark, records))] == [
            expected_due
        ]
    withdrawal_sends = publisher.publish(brands(spark, []), [DAY])
    assert (
        rows(publisher.changes(withdrawal_sends), "change_kind") == [("withdrawn",)] * 3
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_every_line_has_a_receipt_traceable_to_its_message(spark, tables, request):
    folder = request.getfixturevalue(tables)
    receipts = publish_with_receipts(spark, folder)
    sent = receipts.where("outcome = 'sent'")
    expected = run_reference_query(folder, "shared/line_outcomes")
    assert_same_rows(receipts.drop("msg_partition", "msg_offset"), expected)
    assert receipts.where("(msg_offset IS NULL) <> (outcome = 'unreadable')").isEmpty()

    existing = read_table(spark, folder, "topic_messages").groupBy(
        "topic", "msg_partition"
    )
    max_offsets = {
        (topic, p): offset for topic, p, offset in rows(existing.max("msg_offset"))
    }
    lines = sent.join(read_table(spark, folder, "snapshot_lines"), "line_id").toPandas()
    for partition, group in lines.sort_values("msg_offset").groupby(
        ["topic", "msg_partition"]
    ):
        start_offset = max_offsets.get(partition, -1) + 1
        assert group.msg_offset.tolist() == list(
            range(start_offset, start_offset + len(group))
        )
        assert group.groupby("snapshot_id").line_id.is_monotonic_increasing.all()


def test_restart_reads_kafka_only_from_journalled_offsets(spark, tmp_path):
    log = defaultdict(list)
    records = [(1, "a"), (2, "b"), (3, "c")]
    initial, interrupted, restarted = (
        FakeKafkaBroker(spark, str(tmp_path), log) for _ in range(3)
    )
    initial.publisher.publish(brands(spark, [(n, "old") for n in range(9)]))
    interrupted.error = KeyboardInterrupt
    with pytest.raises(KeyboardInterrupt):
        interrupted.publisher.publish(brands(spark, records, NEXT_DAY))

    (rerun,) = restarted.publisher.publish(brands(spark, records, NEXT_DAY))
    assert rerun.outcome == "skipped" and sum(map(len, log.values())) == 12
    assert restarted.reads
    for options in restarted.reads:
        assert json.loads(options["startingOffsets"]) == {"Brand": {"0": 5, "1": 4}}
        assert (
            json.loads(options["assign"]) == {"Brand": [0, 1]}
            and "subscribe" not in options
        )
    receipts = restarted.receipts().where(F.col("day") == NEXT_DAY)
    positions = rows(receipts, "origin", "msg_partition", "msg_offset")
    assert [
        (origin, log["Brand", p][offset].key) for origin, p, offset in positions
    ] == [
        (100, b"1"),
        (101, b"2"),
        (102, b"3"),
    ]


def test_republish_overwrites_possible_partial_writes_to_kafka(spark, tmp_path):
    broker = FakeKafkaBroker(spark, str(tmp_path), defaultdict(list))
    original = [(1, "a"), (2, "a"), (3, "a")]
    broker.publisher.publish(brands(spark, original))
    broker.most, broker.error = 1, ConnectionError("made-up outage")
    with pytest.raises(PublishError):
        broker.publisher.publish(brands(spark, [(1, "b"), (2, "b"), (3, "a")]))
    failed = (
        broker.receipts()
        .where("attempt = 2")
        .selectExpr("msg_offset IS NULL", "error_text")
    )
    assert rows(failed) == [(False, None), (True, "made-up outage")]

    broker.most = broker.error = None
    revert_sends = broker.publisher.publish(brands(spark, original))
    assert (
        rows(decode_json(broker.landed(revert_sends)), *BRAND.columns) == original[:2]
    )


def test_every_line_gets_an_error_receipt_when_broker_is_unreachable(spark, tmp_path):
    def raise_connection_error(*_):
        raise ConnectionError("made-up outage")

    (tmp_path / "Brand.csv").write_text("brandID,brand_name\n1,Acme\n2,Bolt\n")
    broker = FakeKafkaBroker(spark, f"{tmp_path}/journal", defaultdict(list))
    broker.ends = broker.send = broker.landed = raise_connection_error
    with pytest.raises(PublishError):
        snapshots.replay_snapshot(
            spark, str(tmp_path), broker, str(tmp_path), timestamp_at(0)
        )
    assert rows(broker.receipts(), "origin", "msg_offset", "error_text") == [
        (line_id, None, "made-up outage") for line_id in (2, 3)
    ]


def test_records_for_a_new_day_are_encoded_only_once(spark, tmp_path, written_plans):
    topics = FileTopics(spark, str(tmp_path))
    daily.publish_crawl(
        make_listing_crawl(
            spark, [make_listing_response(1, [item(1), item(2)])], range(3)
        ),
        topics,
    )
    assert sum("productID" in plan for plan in written_plans) == 1
    assert topics.read().where("topic = 'Product'").count() == 2


def test_each_unit_scans_only_its_own_messages_after_failure(spark, tmp_path):
    pushed_filters = {}

    class FailingOnFirstDay(FileTopics):
        def send(self, messages, sends):
            if any(send.day == str(DAY) for send in sends):
                raise ConnectionError("made-up outage")
            pushed_filters[sends[0].day] = re.findall(
                "PushedFilters: .*", get_query_plan(messages)
            )
            super().send(messages, sends)

    topics = FailingOnFirstDay(spark, str(tmp_path))
    both_days = brands(spark, [(1, "a")]).union(brands(spark, [(2, "b")], NEXT_DAY))
    with pytest.raises(PublishError):
        topics.publisher.publish(both_days)
    scans = pushed_filters[str(NEXT_DAY)]
    assert scans and all(f"EqualTo(day,{NEXT_DAY})" in scan for scan in scans)
    receipts = rows(topics.receipts(), "day", "msg_offset", "error_text")
    assert receipts == [(DAY, None, "made-up outage"), (NEXT_DAY, 0, None)]
    assert topics.publisher.has_delivered([NEXT_DAY])
    assert not topics.publisher.has_delivered([DAY, NEXT_DAY])


def test_correction_encodes_once_and_shuffles_only_sent_payloads(
    spark, tmp_path, written_plans
):
    topics = FileTopics(spark, str(tmp_path))
    items = [*map(item, range(2000))]
    daily.publish_crawl(
        make_listing_crawl(spark, [make_listing_response(1, items)], range(2000)),
        topics,
    )
    late_crawl = make_listing_crawl(
        spark,
        [
            make_listing_response(1, items),
            make_listing_response(2, [item(5, price=55)]),
        ],
        range(2000),
    )
    written_plans.clear()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        correction = daily.correct_crawl(late_crawl, topics, str(tmp_path))
    assert rows(correction.changes, "record_id", "change_kind") == [(5, "changed")]
    assert sum("productID" in plan for plan in written_plans) == 1
    payload_shuffle_pattern = r"\) Exchange\nInput.*msg_value.*\nArguments: (\w+)"
    assert re.findall(payload_shuffle_pattern, "".join(written_plans)) == [
        "rangepartitioning"
    ]


def test_outbox_retry_skips_extraction_and_sorting(spark, tmp_path, written_plans):
    days = (DAY, NEXT_DAY)
    topics = RejectingPublisher(spark, str(tmp_path), ("Product", DAY))
    crawl = make_listing_crawl(
        spark,
        [make_listing_response(1, [item(1), item(2)], day=day) for day in days],
        range(3),
        days,
    )
    with daily.outbox_of(crawl) as outbox:
        with pytest.raises(PublishError):
            daily.publish_crawl(outbox, topics)
        assert topics.taken == [["Brand", "Brand"], ["Date", "Date"], ["Product"]]
        before_retry = materialize(topics.read().where("topic = 'Product'"))
        topics.units.clear()
        written_plans.clear()
        daily.publish_crawl(outbox, topics)
        files = outbox.placed.inputFiles()
    assert not re.search(
        "http_status|productID|rangepartitioning", "".join(written_plans)
    )
    assert (before_retry.count(), topics.read().where("topic = 'Product'").count()) == (
        2,
        4,
    )
    assert files and not any(exists(spark, file) for file in files)


def test_outbox_preserves_duplicates_and_null_keys_and_handles_empty_input(
    spark, tmp_path, as_if_large
):
    records = [(1, "a"), (None, "x"), (1, "a"), (2, None), (1, "b"), (None, None)]
    both_days = brands(spark, records).union(brands(spark, records, NEXT_DAY))
    outbox = Outbox.of(both_days, store_first=True).in_send_order()
    topics = RejectingPublisher(spark, str(tmp_path), ("Brand", DAY))
    with pytest.raises(PublishError):
        topics.publisher.publish(outbox)
    topics.units.clear()
    assert sorted(send.due for send in topics.publisher.publish(outbox)) == [0, 6]
    sent = topics.receipts().where("error_text IS NULL")
    by_position = [
        row[2:] for row in rows(sent, "msg_offset", "msg_partition", "day", "origin")
    ]
    assert by_position == [(day, n) for day in (NEXT_DAY, DAY) for n in range(100, 106)]
    empty_outbox = Outbox.of(brands(spark, []), store_first=True).in_send_order()
    assert topics.publisher.publish(empty_outbox) == []


def test_single_read_finds_units_delivered_before_failure(spark, tmp_path):
    broker = FakeKafkaBroker(spark, str(tmp_path), defaultdict(list))
    broker.error = ConnectionError("made-up outage")
    both_days = brands(spark, [(1, "a"), (1, "a")]).union(
        brands(spark, [(None, "b")], NEXT_DAY)
    )
    assert [send.outcome for send in broker.publisher.publish(both_days)] == [
        "sent",
        "sent",
    ]
    # The second read builds the receipts.
    assert len(broker.reads) == 2 and sum(map(len, broker.log.values())) == 3


def test_reading_correction_changes_does_not_scan_unchanged_ids(spark, tmp_path):
    publisher = FileTopics(spark, str(tmp_path)).publisher
    unchanged = [(n, "a") for n in range(3, 2000)]
    first = publisher.publish(
        brands(spark, [(0, "a"), (1, "a"), (1, "a"), (None, "x"), *unchanged])
    )
    second = publisher.publish(
        brands(spark, [(1, "a"), (2, None), (None, "y"), *unchanged])
    )
    changes = publisher.changes(second)
    kinds = rows(changes, "record_id", "change_kind")
    assert kinds == [(None, "changed"), (0, "withdrawn"), (1, "changed"), (2, "added")]
    assert spark.read.parquet(*changes.inputFiles()).count() == len(kinds)
    assert publisher.ledger.read(second).count() > len(kinds)
    all_changes = publisher.changes([*first, *second])
    assert rows(all_changes.groupBy("attempt").count()) == [(1, 2000), (2, 4)]
    assert publisher.changes([]).isEmpty()
