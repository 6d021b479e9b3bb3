"""Steps for ``carried.carry``: what a micro-batch and the state before it give.

Each step follows the order of arrival, within a micro-batch and between them. Its docstring
names the columns of the state.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rillflow.operators.lateness import lateness_labels
from rillflow.operators.scan import last_row, running, sized_slices

SLICE_ROWS = 1_000_000  # rows per slice of an ordered scan (on average)


def _seconds(value: float) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(value)))


def late_firings(batch: DataFrame, state: DataFrame, size_s: int, delay_s: int, lateness_s: int) -> DataFrame:
    """Results of time windows: one when the watermark passes the window, and a corrected one for
    each late row that is still allowed.

    ``batch`` has ``key, row_id, ts, arrival, value``. The watermark trails the largest ``ts``
    of earlier rows by ``delay_s``. Rows of the result with ``fired`` are firings: ``key,
    w_start, fire_no, late_id, n, total``. Those with ``kept`` are the state: these columns,
    ``waiting`` for windows whose first result is due, and ``high_us``, the largest ``ts`` so
    far, in a row without ``w_start``. A window leaves the state when it can't fire any more.
    """
    before = state.agg(F.max("high_us")).first()[0]
    high = batch.agg(F.max(F.greatest(F.unix_micros("ts"), F.lit(before)))).first()[0] or before
    labelled = lateness_labels(batch, "ts", ["arrival", "row_id"], size_s, delay_s, lateness_s,
                               bucket=sized_slices(batch, "arrival", SLICE_ROWS), before_us=before)
    on_time = labelled.where("label = 'on_time'").groupBy("key", "w_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.lit(0).alias("fire_no"), F.lit(True).alias("waiting"))
    open_windows = (state.where("w_start is not null").select("key", "w_start", "n", "total", "fire_no", "waiting")
                    .unionByName(on_time).groupBy("key", "w_start")
                    .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("fire_no").alias("fire_no"),
                         F.max("waiting").alias("waiting")))
    late = labelled.where("label = 'refire'").select(
        "key", "w_start", F.col("row_id").alias("late_id"), "arrival", F.lit(1).alias("n"), F.col("value").alias("total"),
        F.lit(0).alias("fire_no"), F.lit(False).alias("waiting"))

    passed_by = F.timestamp_micros(F.lit(high)) - _seconds(delay_s)
    last_tick = F.col("w_start") + _seconds(size_s) - _seconds(0.000001)
    fired = F.col("late_id").isNotNull() | (F.col("waiting") & (last_tick <= passed_by))
    order = Window.partitionBy("key", "w_start").orderBy(F.asc_nulls_first("arrival"), F.asc_nulls_first("late_id"))
    rows = (open_windows.unionByName(late, allowMissingColumns=True).withColumn("fired", F.coalesce(fired, F.lit(False)))
            .select("key", "w_start", "late_id", "fired", F.sum("n").over(order).alias("n"), F.sum("total").over(order).alias("total"),
                    F.sum(F.col("fire_no") + F.col("fired").cast("int")).over(order).alias("fire_no"),
                    (F.col("waiting") & ~F.col("fired")).alias("waiting"), F.lead(F.lit(1)).over(order).isNull().alias("last")))
    allowed = F.coalesce(last_tick + _seconds(lateness_s) > passed_by, F.lit(True))
    clock = batch.sparkSession.range(1).select(F.lit(high).cast("long").alias("high_us"), F.lit(True).alias("kept"), F.lit(False).alias("fired"))
    return (rows.withColumn("kept", F.col("last") & allowed).drop("last").unionByName(clock, allowMissingColumns=True))


def smallest_changes(batch: DataFrame, state: DataFrame, n: int) -> DataFrame:
    """How the ``n`` smallest rows so far change, row by row.

    ``batch`` has ``seq, value``, and ``seq`` is the order of arrival. Earlier rows win ties. The
    result has ``seq, value, pos_in, out_seq``: the place at which a row came in, and the row
    that pushed it off. Rows that are still among the smallest have no ``out_seq``; they are
    the state. Each task first leaves out what can't come in after its own earlier rows, so that
    few rows are left for the one task that puts them in order.
    """
    held = sorted((r.value, r.seq, r.pos_in) for r in state.collect())  # n rows at most

    def entering(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [value for value, _, _ in held]
        for rows in batches:
            taken = []
            for i, value in enumerate(rows.column("value").to_pylist()):
                if len(best) < n or value < best[-1]:
                    insort(best, value)
                    del best[n:]
                    taken.append(i)
            yield rows.take(pa.array(taken, pa.int64()))

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = list(held)
        for rows in batches:
            out = []
            for seq, value in zip(rows.column("seq").to_pylist(), rows.column("value").to_pylist()):
                place = sum(other <= value for other, _, _ in best)
                if place < n:
                    best.insert(place, (value, seq, place + 1))
                    out += [(s, v, p, seq) for v, s, p in best[n:]]
                    del best[n:]
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row)) for row in out], kinds)
        yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, (s, v, p, None))) for v, s, p in best], kinds)

    schema = f"seq long, value {batch.schema['value'].dataType.simpleString()}, pos_in int, out_seq long"
    rows = batch.where("value is not null").select(F.col("seq").cast("long").alias("seq"), "value")
    kinds = to_arrow_schema(rows.sparkSession.createDataFrame([], schema).schema)
    few = rows.repartitionByRange("seq").sortWithinPartitions("seq").mapInArrow(entering, rows.schema)
    return few.repartition(1).sortWithinPartitions("seq").mapInArrow(changes, schema)


def count_or_time_groups(batch: DataFrame, state: DataFrame, most: int, wait_s: int) -> DataFrame:
    """Rows of a key in groups that close at ``most`` rows or ``wait_s`` after the first.

    ``batch`` has ``key, row_id, arrival``; the clock is ``arrival`` over all keys. The result
    has ``key, group_no, opened_us, closed_us, closed_by, row_ids``. Groups without
    ``closed_us`` are the state: they are still open, or, without rows, keep a key's number.
    A key's rows pass through one task in order; it holds the ids of one open group.
    """
    wait = wait_s * 1_000_000
    now = batch.agg(F.max(F.unix_micros("arrival"))).first()[0]
    schema = "key string, group_no long, opened_us long, closed_us long, closed_by string, row_ids array<long>"

    def grouped(key: str | None, rows: Iterator[dict]) -> Iterator[tuple]:
        number, opened, ids = 0, None, []
        for row in rows:
            if row["row_ids"] is not None:
                number, opened, ids = row["group_no"], row["at"], row["row_ids"]
                continue
            if ids and row["at"] >= opened + wait:
                yield key, number, opened, opened + wait, "time", ids
                ids = []
            if not ids:
                number, opened = number + 1, row["at"]
            ids = [*ids, row["row_id"]]
            if len(ids) == most:
                yield key, number, opened, row["at"], "count", ids
                ids = []
        if ids and now is not None and now >= opened + wait:
            yield key, number, opened, opened + wait, "time", ids
            ids = []
        yield key, number, opened if ids else None, None, None, ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, out = (row for b in batches for at in range(0, b.num_rows, 10_000) for row in b.slice(at, 10_000).to_pylist()), []
        for key, own in groupby(rows, lambda r: r["key"]):
            for found in grouped(key, own):
                out.append(dict(zip(kinds.names, found)))
                if len(out) == 10_000:
                    yield pa.RecordBatch.from_pylist(out, kinds)
                    out = []
        yield pa.RecordBatch.from_pylist(out, kinds)

    kinds = to_arrow_schema(batch.sparkSession.createDataFrame([], schema).schema)
    rows = batch.select("key", F.unix_micros("arrival").alias("at"), "row_id").unionByName(
        state.select("key", F.col("opened_us").alias("at"), "group_no", "row_ids"), allowMissingColumns=True)
    return (rows.repartition("key").sortWithinPartitions("key", F.col("row_ids").isNull(), "at", "row_id")
            .select("key", "at", "row_id", "group_no", "row_ids").mapInArrow(run, schema))


def silences(batch: DataFrame, state: DataFrame, limit_s: int) -> DataFrame:
    """Times without rows of a key that are longer than ``limit_s``.

    ``batch`` has ``key, row_id, arrival``; the clock is ``arrival`` over all keys. The result has
    ``key, last_at, last_id, resumed_at``. Rows with ``kept`` are the state: each key's last
    row so far, ``alerted`` once the clock has passed its limit. Rows with ``raised`` are the
    alerts of this micro-batch, and rows with ``resumed_at`` the silences that ended.
    """
    now = batch.agg(F.max("arrival")).first()[0]
    last = F.struct(F.col("arrival").alias("last_at"), F.col("row_id").alias("last_id"))
    rows = batch.select("key", "row_id", "arrival", F.lit(None).cast("boolean").alias("alerted")).unionByName(
        state.select("key", F.col("last_id").alias("row_id"), F.col("last_at").alias("arrival"), "alerted"))
    before = running(rows, ["key"], ["arrival", "row_id"], {"before": last_row(["arrival", "row_id"], last.alias("last"))},
                     sized_slices(rows, "arrival", SLICE_ROWS), inclusive=False)
    ended = (before.where(F.col("alerted").isNull() & (F.col("arrival") > F.col("before.last.last_at") + _seconds(limit_s)))
             .select("key", "before.last.last_at", "before.last.last_id", F.col("arrival").alias("resumed_at"),
                     F.lit(False).alias("kept"), F.lit(False).alias("raised")))
    silent = F.coalesce(F.lit(now) > F.col("last.last_at") + _seconds(limit_s), F.lit(False))
    newest = rows.groupBy("key").agg(F.max(last).alias("last"), F.max(F.struct(last, "alerted")).alias("state"))
    known = F.coalesce("state.alerted", F.lit(False))
    return ended.unionByName(newest.select(
        "key", "last.last_at", "last.last_id", F.lit(True).alias("kept"), (silent & ~known).alias("raised"),
        (silent | known).alias("alerted")), allowMissingColumns=True)


def parts(**conditions: str) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Parts of a step's result by condition."""
    return {name: (lambda rows, c=condition: rows.where(c)) for name, condition in conditions.items()}
