"""Test that streaming jobs match batch results regardless of batching, order and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from marketstar.sources.tables import SCHEMAS, table_path
from marketstar.streaming import logs
from marketstar.streaming.archives import DeadLetterStream
from marketstar.streaming.logs import create_message_log
from marketstar.streaming.monitors import PriceDropStream
from tests.landing import LandingZone
from tests.market import make_message, product_json
from tests.support import (
    rows,
    table,
)


def test_late_message_retracts_alert_and_emits_new_one(spark, landing):
    def send_and_get_alerts(*price_events):
        landing.send(
            *(
                make_message("Product", h, product_json(1, price=p), h)
                for p, h in price_events
            )
        )
        job = PriceDropStream(spark, landing.target).run(
            landing.topics, landing.checkpoint
        )
        return rows(job.alerts(), "msg_offset", "old_price", "new_price")

    assert send_and_get_alerts((100, 0), (100, 1), (90, 100), (82, 101)) == [
        (100, 100, 90)
    ]
    assert send_and_get_alerts((85, 50)) == [(50, 100, 85)]


def test_alerts_from_digest_match_alerts_from_full_log(spark, landing):
    def send_and_run(*price_events):
        landing.send(
            *(
                make_message("Product", h, product_json(1, price=p), h)
                for p, h in price_events
            )
        )
        job = PriceDropStream(spark, landing.target, late_days=1, digest_every=1)
        return job.run(landing.topics, landing.checkpoint)

    columns = ("msg_offset", "old_price", "new_price")
    job = send_and_run((100, 0), (100, 1), (200, 2), (190, 240), (190, 241))
    assert rows(job.digests.read_latest(), "msg_offset") == [(2,), (240,), (241,)]
    assert rows(send_and_run((150, 230)).alerts(), *columns) == [(230, 200, 150)]
    job_with_pre_digest_events = send_and_run((50, -5), (400, -6))
    assert rows(job_with_pre_digest_events.alerts(), *columns) == [
        (-5, 400, 50),
        (230, 200, 150),
    ]


def test_batch_deduplication_reads_only_overlapping_partitions(
    spark, tmp_path, monkeypatch
):
    log = create_message_log(spark, str(tmp_path), "msg_key BINARY")
    scanned_folders = []
    read_folders = logs.read_folders

    def read_folders_spy(spark, folders, schema):
        scanned_folders.extend(folder for folder in folders if "/day=" in folder)
        return read_folders(spark, folders, schema)

    def add_batch(batch_id: int, *offsets: int) -> list[tuple]:
        batch = table(
            spark,
            SCHEMAS["topic_messages"],
            [make_message("Brand", n, None) for n in offsets],
        )
        return rows(log.add(batch, batch_id), "msg_offset")

    monkeypatch.setattr(logs, "read_folders", read_folders_spy)
    for batch_id in range(4):
        add_batch(batch_id, 10 * batch_id, 10 * batch_id + 5)
    assert scanned_folders == []
    assert add_batch(4, 10, 12) == [(12,)]
    assert scanned_folders == [f"{log.path(1)}/day=2023-05-15"]


def test_rejects_mismatched_target_and_checkpoint(spark, landing, tmp_path):
    landing.send(make_message("Brand", 0, None))
    DeadLetterStream(spark, landing.target).run(landing.topics, landing.checkpoint)
    with pytest.raises(ValueError, match="another checkpoint"):
        DeadLetterStream(spark, landing.target).run(landing.topics, f"{tmp_path}/fresh")
    with pytest.raises(ValueError, match="missing from"):
        DeadLetterStream(spark, f"{tmp_path}/fresh").run(
            landing.topics, landing.checkpoint
        )


def _with_empty_tables(landing: LandingZone, data_dir: str) -> str:
    """Add an empty `snapshot_lines` table for the reference SQL and return the landing folder."""
    landing.land(
        "snapshot_lines",
        pq.read_table(table_path(data_dir, "snapshot_lines")).slice(0, 0),
    )
    return landing.folder
