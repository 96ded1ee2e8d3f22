"""Track each id's latest version in Spark's keyed state and emit a changelog.

A streaming aggregate could also track the latest version, but it only emits the new value. Running
totals also need the old value to retract it. This operator emits both, avoiding a table lookup.

The overhead of one Python call per id would dominate, so ids are hashed into buckets and each
bucket's state is one serialized matrix. A batch reads and writes only the buckets of its ids.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

IDS_PER_BUCKET = 256
_MIN_BUCKETS = 1024

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_bucket_count(num_ids: int) -> int:
    return max(num_ids // IDS_PER_BUCKET, _MIN_BUCKETS)


def build_version_changelog(
    versions: DataFrame, key: str, order_by: Sequence[str], cells: int
) -> DataFrame:
    """Per batch, emit each id's new latest version (`sign` 1) and the one it replaces (`sign` -1).

    All columns must be non-null integers. Stale or duplicate versions emit nothing. `cells` is the
    bucket count and must not change for a given checkpoint. Each task deduplicates its rows before
    the shuffle to limit skew from hot keys.
    """
    sort_keys = [key, *order_by]
    columns = [
        *sort_keys,
        *(name for name in versions.columns if name not in sort_keys),
    ]
    schema = ", ".join(f"{name} BIGINT" for name in columns)

    def deduplicate_locally(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            yield pd.DataFrame(
                _get_latest_rows(pdf.to_numpy(np.int64), len(sort_keys)),
                columns=columns,
            )

    def update_state(
        _, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_bytes = state.get[0] if state.exists else b""
        previous = current = np.frombuffer(state_bytes, "<i8").reshape(-1, len(columns))
        for pdf in pdfs:
            incoming = pdf.to_numpy(np.int64)[:, : len(columns)]
            current = _get_latest_rows(np.vstack([current, incoming]), len(sort_keys))
        if len(changes := _compute_signed_changes(previous, current)):
            state.update((current.astype("<i8").tobytes(),))
            yield pd.DataFrame(changes, columns=[*columns, "sign"])

    return (
        versions.select(*columns)
        .mapInPandas(deduplicate_locally, schema)
        .withColumn("cell", F.pmod(F.xxhash64(key), F.lit(cells)))
        .groupBy("cell")
        .applyInPandasWithState(
            update_state,
            f"{schema}, sign BIGINT",
            "rows BINARY",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _get_latest_rows(rows: np.ndarray, num_sort_keys: int) -> np.ndarray:
    """Sort by the first `num_sort_keys` columns and return the last row per id, in id order."""
    rows = rows[np.lexsort(rows[:, :num_sort_keys].T[::-1])]
    is_last = np.ones(len(rows), bool)
    is_last[:-1] = rows[1:, 0] != rows[:-1, 0]
    return rows[is_last]


def _compute_signed_changes(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    """Return retracted rows with sign -1 and added rows with sign 1.

    Both inputs must be sorted by id, and every id in `previous` must also be in `current`.
    """
    indices = np.searchsorted(current[:, 0], previous[:, 0])
    is_unchanged = (current[indices] == previous).all(axis=1)
    retracted = previous[~is_unchanged]
    added = np.delete(current, indices[is_unchanged], axis=0)
    return np.column_stack(
        [
            np.vstack([retracted, added]),
            np.repeat([-1, 1], [len(retracted), len(added)]),
        ]
    )
