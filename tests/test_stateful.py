"""Per-key logic with timers: accesses to the state store, timers and restarts."""

import pytest
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from rillflow.plans import live
from rillflow.streaming.stateful import ActivationTimeout, KeyGroup, Reminders


class Store:
    """Stands in for the state store of one group, and counts how often it is asked."""

    def __init__(self):
        self.value, self.timers, self.asked = None, set(), 0

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.asked += 1
        return self.value

    def update(self, value):
        self.asked += 1
        self.value = value

    def registerTimer(self, due_ms):
        self.asked += 1
        self.timers.add(due_ms)

    def expire(self, group, now):
        found = []
        while due := sorted(t for t in self.timers if t <= now):
            found += group.handleExpiredTimer((0,), TimerValues(now, now), ExpiredTimerInfo(due[0]))
            self.timers.remove(due[0])
        return found


@pytest.fixture
def store():
    return Store()


def _group(store, logic, event_time):
    group = KeyGroup("order_ref", logic, event_time)
    group.init(store)
    return group


def test_a_group_of_keys_asks_the_store_a_few_times(store):
    group = _group(store, Reminders(), False)
    rows = [Row(event_id=i, order_ref=f"o{i % 100}", kind="k", ts_ms=i, due_ms=1000 + i % 100) for i in range(300)]
    assert len(list(group.handleInputRows((0,), rows, TimerValues(0, 0)))) == 300
    assert store.asked <= 3
    fired = store.expire(group, 1049)
    assert sorted((r.event_id, r.fire_ms) for r in fired) == [(200 + i, 1000 + i) for i in range(50)]
    # What fired doesn't fire again, an earlier reminder overtakes those that wait, and nothing is lost.
    again = [rows[0], Row(event_id=999, order_ref="o99", kind="k", ts_ms=0, due_ms=1050)]
    list(group.handleInputRows((0,), again, TimerValues(1049, 1049)))
    fired = store.expire(group, 2000)
    assert sorted(r.fire_ms for r in fired) == sorted([*range(1050, 1100), 1050])
    assert {r.event_id for r in fired if r.order_ref == "o99"} == {999}
    assert store.asked <= 20


@pytest.mark.parametrize("cut", [1, 2, 4])
def test_outcomes_of_orders_do_not_depend_on_arrival(store, cut):
    group = _group(store, ActivationTimeout(2000), True)
    events = [("late", 5, 9000), ("quick", 3, 3000), ("late", 1, 1000), ("quick", 2, 1500), ("one", 4, 50)]
    rows = [Row(order_ref=o, event_id=e, ts_ms=t) for o, e, t in events]
    for start in range(0, len(rows), cut):
        list(group.handleInputRows((0,), rows[start:start + cut], TimerValues(0, 0)))
    assert sorted(map(tuple, store.expire(group, 99_000))) == [
        ("late", 1000, 2, 0, 3000), ("one", 50, 1, 0, 2050), ("quick", 1500, 2, 1, 3500)]


def test_timeouts_of_many_orders_ask_the_store_a_few_times(store):
    group = _group(store, ActivationTimeout(2000), True)
    list(group.handleInputRows((0,), [Row(order_ref=i, event_id=i, ts_ms=i) for i in range(100)], TimerValues(0, 0)))
    assert sorted(r.fired_at_ms for r in store.expire(group, 99_000)) == [2000 + i for i in range(100)]
    assert store.asked <= 5


def test_reminders_go_on_after_a_stop(spark, scratch):
    def add(rows):
        (spark.createDataFrame(rows, "event_id long, order_ref string, kind string, ts_ms long, due_ms long")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/order_events.parquet"))

    add([(1, "a", "new", 10, 500), (2, None, "new", 20, None)])
    live.reminder_timers_stream(spark, scratch, scratch.strip("/").replace("/", "-"))
    # Many more rows than at the start: keys are still found in their groups.
    add([(3, "a", "paid", 30, 500), (4, "a", "sent", 40, 600)] + [(i, f"x{i}", "new", i, None) for i in range(10, 900)])
    found = live.reminder_timers_stream(spark, scratch, scratch.strip("/").replace("/", "-")).collect()
    assert sorted((r.event_id, r.fire_ms) for r in found if r.kind_out == "fired") == [(1, 500), (4, 600)]
    assert sorted(r.event_id for r in found if r.kind_out == "pass") == [1, 2, 3, 4, *range(10, 900)]
