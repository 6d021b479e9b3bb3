"""Per-key logic with state and timers over streams (``transformWithState``).

``KeyLogic`` handles the rows and timers of one key. Keys share their place in the state store
with some others of the same hash: each access to the store is a message between two
processes, and so a micro-batch needs a few for a group of keys instead of a dozen for each.

``ActivationTimeout`` has a timer in event time: the first event of an order arms it, a later
event within the bound confirms the order, and the timer emits the order's outcome once.
``Reminders`` has timers on the processing clock.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

TIMEOUT_SCHEMA = ("order_ref string, first_ts_ms long, events long, confirmed int, "
                  "fired_at_ms long")

# Rows per group of keys (on average) when a stream starts.
GROUP_ROWS = 250


class KeyLogic:
    """What happens to one key. ``state`` is the key's own dictionary, at first empty, and
    ``timers`` its times to come, in epoch milliseconds; both may be changed and are kept. The rows
    of a micro-batch come in any order."""

    def on_row(self, key: Any, state: dict, timers: set[int], row: Row) -> Iterator[Row]:
        raise NotImplementedError

    def on_timer(self, key: Any, state: dict, timers: set[int], due_ms: int) -> Iterator[Row]:
        raise NotImplementedError


class KeyGroup(StatefulProcessor):
    """Runs a ``KeyLogic`` for a group of keys, which are read and written at once. Of their timers
    the next one is set for the group."""

    def __init__(self, key: str, logic: KeyLogic, event_time: bool):
        self.key, self.logic, self.event_time = key, logic, event_time

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.stored = handle.getValueState("keys", "keys binary")

    def _load(self) -> tuple[dict[Any, tuple[dict, set[int]]], set[int]]:
        """State and timers by key, and the timers that are set for the group."""
        stored = self.stored.get()
        return pickle.loads(stored[0]) if stored else ({}, set())

    def _save(self, keys: dict[Any, tuple[dict, set[int]]], armed: set[int]) -> None:
        due = min((min(timers) for _, timers in keys.values() if timers), default=None)
        if due is not None and due < min(armed, default=due + 1):
            self.handle.registerTimer(due)
            armed.add(due)
        self.stored.update((pickle.dumps((keys, armed)),))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        keys, armed = self._load()
        for row in rows:
            name = row[self.key]
            if name not in keys:
                keys[name] = {}, set()
            yield from self.logic.on_row(name, *keys[name], row)
        self._save(keys, armed)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs() if self.event_time else timerValues.getCurrentProcessingTimeInMs()
        keys, armed = self._load()
        armed.discard(expiredTimerInfo.getExpiryTimeInMs())
        for name, (state, timers) in keys.items():
            while timers and (due := sorted(t for t in timers if t <= now)):
                for time in due:
                    timers.remove(time)
                    yield from self.logic.on_timer(name, state, timers, time)
        self._save(keys, armed)

    def close(self) -> None:
        pass


def group_count(spark: SparkSession, work: str, rows: int) -> int:
    """Groups of keys for a stream that starts with ``rows`` rows. The number is kept below
    ``work``, since a stream that goes on must find its keys in the groups they were in."""
    for mode in ("ignore", "append"):  # a stop while the number was written leaves an empty folder
        spark.createDataFrame([(1 + rows // GROUP_ROWS,)], "groups long").coalesce(1).write.mode(mode).parquet(f"{work}/groups")
        if kept := spark.read.schema("groups long").parquet(f"{work}/groups").first():
            return kept.groups
    raise RuntimeError(f"no number of groups in {work}/groups")


def keyed_process(events: DataFrame, key: str, logic: KeyLogic, output_schema: str, groups: int,
                  time_mode: str = "EventTime", event_time: str | None = None,
                  delay: str = "0 seconds") -> DataFrame:
    """Run user per-key logic with state and timers over a stream.

    ``event_time`` names the timestamp column whose watermark drives event-time timers.
    ``groups`` must stay the same for a checkpoint (see ``group_count``); a micro-batch
    rewrites the state of the groups that it has rows of.
    """
    if event_time:
        events = events.withWatermark(event_time, delay)
    return (events.withColumn("key_group", F.pmod(F.xxhash64(key), F.lit(groups))).groupBy("key_group")
            .transformWithState(KeyGroup(key, logic, time_mode == "EventTime"), output_schema, "Append", time_mode))


class ActivationTimeout(KeyLogic):
    """Per order: first event time, events seen, confirmation, and an event-time timer."""

    def __init__(self, within_ms: int = 2000):
        self.within_ms = within_ms

    def on_row(self, key, state, timers, row) -> Iterator[Row]:
        state["events"] = state.get("events", 0) + 1
        event, first = (row.event_id, row.ts_ms), state.get("first")
        if first is None or event < first and timers:  # once the outcome is out, the first event stays
            state["first"], event = event, first
            timers.clear()
            timers.add(row.ts_ms + self.within_ms)
        if event is not None:
            state["next_ts"] = min(event[1], state.get("next_ts", event[1]))  # earliest of the other events
        return iter([])

    def on_timer(self, key, state, timers, due_ms) -> Iterator[Row]:
        # The state stays, so that a later event of the order doesn't start it anew.
        first = state["first"][1]
        confirmed = "next_ts" in state and state["next_ts"] - first <= self.within_ms
        yield Row(order_ref=key, first_ts_ms=first, events=state["events"], confirmed=int(confirmed), fired_at_ms=due_ms)


def order_activation_stream(order_events: DataFrame, groups: int, within_ms: int = 2000,
                            delay: str = "0 seconds") -> DataFrame:
    """Streaming activation timeouts over order events (event time from ``ts_ms``). Events more
    than ``delay`` behind the newest one of earlier micro-batches are dropped."""
    events = order_events.withColumn("event_ts", F.timestamp_millis("ts_ms"))
    return keyed_process(events.select("order_ref", "event_id", "ts_ms", "event_ts"),
                         "order_ref", ActivationTimeout(within_ms), TIMEOUT_SCHEMA, groups,
                         "EventTime", "event_ts", delay)


REMINDER_SCHEMA = "event_id long, order_ref string, kind string, ts_ms long, kind_out string, fire_ms long"


class Reminders(KeyLogic):
    """Per order: passes events on, and emits the latest one again at each due time of the
    processing clock. A due time counts once, also when it comes again after it fired."""

    def on_row(self, key, state, timers, row) -> Iterator[Row]:
        if "latest" not in state or row.event_id > state["latest"][0]:
            state["latest"] = row.event_id, row.kind, row.ts_ms
        seen = state.setdefault("due", set())
        if row.due_ms is not None and row.due_ms not in seen:
            seen.add(row.due_ms)
            timers.add(row.due_ms)
        yield Row(event_id=row.event_id, order_ref=key, kind=row.kind, ts_ms=row.ts_ms, kind_out="pass", fire_ms=None)

    def on_timer(self, key, state, timers, due_ms) -> Iterator[Row]:
        event_id, kind, ts_ms = state["latest"]
        yield Row(event_id=event_id, order_ref=key, kind=kind, ts_ms=ts_ms, kind_out="fired", fire_ms=due_ms)


def reminders(order_events: DataFrame, groups: int) -> DataFrame:
    """Order events with their reminders (``due_ms``) on the processing clock."""
    events = order_events.select("event_id", "order_ref", "kind", "ts_ms", "due_ms")
    return keyed_process(events, "order_ref", Reminders(), REMINDER_SCHEMA, groups, "ProcessingTime")
