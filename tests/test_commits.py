"""Commit log crash recovery and concurrent read consistency. All faults are simulated."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest
from marketstar.sources import commits
from marketstar.sources.commits import CommitConflict, CommitLog
from tests.market import make_message
from tests.support import rows

CRASH_POINTS = [
    (call, after) for call in ("create", "mkdirs", "rename") for after in (False, True)
]


class SimulatedCrash(Exception):
    pass


class CrashingFileSystem:
    """File system wrapper that raises SimulatedCrash just before or after a given method call."""

    def __init__(self, file_system, call: str, after: bool):
        self.file_system = file_system
        self.call = call
        self.after = after

    def __getattr__(self, name: str):
        def crash(*args):
            if self.after:
                getattr(self.file_system, name)(*args)
            raise SimulatedCrash(name)

        return crash if name == self.call else getattr(self.file_system, name)


def inject_crash(log: CommitLog, call: str, after: bool) -> CommitLog:
    log.file_system = CrashingFileSystem(log.file_system, call, after)
    return log


@pytest.fixture(autouse=True)
def short_pages(monkeypatch):
    monkeypatch.setattr(commits, "COMMITS_PER_PAGE", 2)


def test_history_is_newest_first_and_commit_files_are_immutable(spark, tmp_path):
    log, mtimes = CommitLog(spark, str(tmp_path)), {}
    assert log.latest() is None
    for number in range(25):
        log.append({"number": number})
        for file in tmp_path.rglob("*.json"):
            assert (
                mtimes.setdefault(file, file.stat().st_mtime_ns)
                == file.stat().st_mtime_ns
            )
    history = CommitLog(spark, str(tmp_path)).history()
    assert [state["number"] for state in history] == list(reversed(range(25)))


@pytest.mark.parametrize(("call", "after"), CRASH_POINTS)
def test_append_is_atomic_on_crash(spark, tmp_path, call, after):
    for state in ("older", "old"):
        CommitLog(spark, str(tmp_path)).append(state)
    with pytest.raises(SimulatedCrash):
        inject_crash(CommitLog(spark, str(tmp_path)), call, after).append("new")
    recovered_log = CommitLog(spark, str(tmp_path))
    assert recovered_log.latest() == (
        "new" if (call, after) == ("rename", True) else "old"
    )
    recovered_log.append("next")
    assert recovered_log.latest() == "next"


@pytest.mark.parametrize("left", [b"", b'{"number"', b"\0" * 13])
def test_partially_written_commit_is_skipped(spark, tmp_path, left):
    log = CommitLog(spark, str(tmp_path))
    for number in range(2):
        log.append({"number": number})
    max(tmp_path.rglob("*.json")).write_bytes(left)
    assert log.latest() == {"number": 0}
    log.append({"number": 2})
    assert list(log.history()) == [{"number": 2}, {"number": 0}]


def test_second_writer_raises_commit_conflict(spark, tmp_path):
    first_writer, second_writer = (CommitLog(spark, str(tmp_path)) for _ in range(2))
    assert first_writer.latest() is second_writer.latest() is None
    first_writer.append("first")
    with pytest.raises(CommitConflict):
        second_writer.append("second")
    assert second_writer.latest() == "first"


def test_concurrent_reads_are_never_empty_and_are_monotonic(spark, tmp_path):
    writer, reader = (CommitLog(spark, str(tmp_path)) for _ in range(2))
    writer.append(0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: [writer.append(n) for n in range(1, 200)])
        states = []
        while not future.done():
            states.append(reader.latest())
    future.result()
    assert len(set(states)) > 10 and states == sorted(states)
