"""Test helpers for feeding streaming jobs incrementally and injecting crashes."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketstar.sources.tables import SCHEMAS, table_path
from marketstar.sources.topics import TopicLog
from tests.support import arrow_table


class LandingZone:
    """A folder where table data arrives incrementally as Parquet files."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = str(folder / "landing")
        self.target = str(folder / "target")
        self.checkpoint = str(folder / "checkpoint")
        self.topics = TopicLog(spark, table_path(self.folder, "topic_messages"))

    def land(self, table_name: str, chunk: pa.Table) -> None:
        folder = Path(table_path(self.folder, table_name))
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(chunk, folder / f"{len(list(folder.iterdir()))}.parquet")

    def send(self, *messages: tuple) -> None:
        self.land("topic_messages", arrow_table(SCHEMAS["topic_messages"], messages))

    def replay(
        self,
        data_dir: str,
        job_factory,
        tables=("topic_messages",),
        source_factory=None,
    ):
        """Replay the tables in three random, overlapping chunks; crash and resume on the second."""
        rng = random.Random(3)
        chunks = {
            name: _pieces(pq.read_table(table_path(data_dir, name)), rng)
            for name in tables
        }
        for batch_index in range(3):
            for name in tables:
                self.land(name, chunks[name][batch_index])
            source = source_factory() if source_factory else self.topics
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    inject_crash(job_factory()).run(source, self.checkpoint)
            job = job_factory().run(source, self.checkpoint)
        return job


def _pieces(table: pa.Table, rng: random.Random) -> list[pa.Table]:
    shuffled_indices = rng.sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[n::3] + shuffled_indices[:2]) for n in range(3)]


def inject_crash(job):
    original_process = job.process

    def process_and_crash(batch, batch_id):
        original_process(batch, batch_id)
        raise RuntimeError("made-up crash")

    job.process = process_and_crash
    return job
