"""Row enrichment from an outside lookup with bounded concurrency and a timeout.

When the lookup is itself a table, join it instead (see ``joins.equi_join``): Spark then
broadcasts it when it is measured small or shuffles both sides. This operator is for
lookups that only exist as a call (a service, a key-value store): each task runs at most
``capacity`` calls at a time, gives each call ``timeout_s``, and emits rows in the order
their lookups finish.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, wait
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def async_lookup(df: DataFrame, key: str, lookup: Callable[[Any], Any], out: str,
                 out_type: str = "string", capacity: int = 10, timeout_s: float = 40.0,
                 failure: Any = "null") -> DataFrame:
    """Add ``out`` = ``lookup(row[key])`` to every row, none dropped.

    Each task runs at most ``capacity`` lookups at a time. A lookup that raises or runs past
    ``timeout_s`` (counted from its start) yields ``failure``. A call can't be ended from
    outside, so it keeps its place until it returns; when no place gets free within ten times
    ``timeout_s``, the rows that wait for one yield ``failure`` as well. Output order is completion order.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out, T._parse_datatype_string(
        out_type))])

    def call(value: Any) -> Future:
        fut: Future = Future()

        def target() -> None:
            if not fut.set_running_or_notify_cancel():
                return
            try:
                fut.set_result(lookup(value))
            except BaseException as exc:
                fut.set_exception(exc)

        threading.Thread(target=target, daemon=True).start()
        return fut

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        overdue: set[Future] = set()  # calls that have timed out and still run
        for pdf in batches:
            keys = pdf[key].tolist()
            results: list = [failure] * len(keys)
            pending: dict[Future, tuple[int, float]] = {}
            finished, at = [], 0
            while at < len(keys) or pending:
                overdue = {f for f in overdue if not f.done()}
                while at < len(keys) and len(pending) + len(overdue) < capacity:
                    pending[call(keys[at])] = at, time.monotonic() + timeout_s
                    at += 1
                if not pending:
                    if not wait(overdue, 10 * timeout_s, FIRST_COMPLETED).done:
                        finished += range(at, len(keys))
                        at = len(keys)
                    continue
                nearest = min(deadline for _, deadline in pending.values())
                wait([*pending, *overdue], max(0.0, nearest - time.monotonic()), FIRST_COMPLETED)
                now = time.monotonic()
                for future, (i, deadline) in list(pending.items()):
                    if future.done():
                        if future.exception() is None:
                            results[i] = future.result()
                    elif now < deadline:
                        continue
                    else:
                        overdue.add(future)
                    del pending[future]
                    finished.append(i)
            part = pdf.iloc[finished].copy()
            part[out] = [results[i] for i in finished]
            yield part

    return df.mapInPandas(per_task, schema)
