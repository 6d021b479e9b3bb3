"""Running aggregates over ordered rows that stay parallel when one key is huge.

Every ordered operator in this library (running sums, previous-row lookups, watermarks,
visits, patterns) is a *scan*: per key, an aggregate over the rows before (or after) each
row in a total order. A plain ``Window.partitionBy(key).orderBy(order)`` sends a key's
rows to one task, so a key holding a third of the data becomes a third of the job in one
task, and an unkeyed scan becomes the whole job in one task.

``running`` splits each key's order into *buckets*: a bucket is any column that never
decreases along the order (a slice of ids or of time). It then

1. computes the scan inside each (key, bucket) with an ordinary window,
2. aggregates each (key, bucket) to one row (with map-side partial aggregation),
3. scans that small per-bucket table to get what the earlier buckets carry in, and
4. joins the carry back and combines it with the in-bucket result.

Only associative aggregates are allowed (sum, count, min, max); min and max over structs
give first/last-row and arg-min/arg-max lookups, so the same four cover every operator.
The per-(key, bucket) table has at most one row per bucket a key occupies, so a hot key
costs one small row per bucket instead of one giant task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import materialize

_LOCAL = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
_CARRY = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}

Agg = tuple[str, Column]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _combine(op: str, carry: Column, local: Column) -> Column:
    if op == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if op == "sum":
        return (F.when(carry.isNull(), local).when(local.isNull(), carry)
                .otherwise(carry + local))
    if op == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def _frame(inclusive: bool) -> tuple[int, int]:
    # Always a growing frame from the partition start: Spark evaluates it in one pass,
    # whereas frames ending at the partition end are re-aggregated for every row.
    return Window.unboundedPreceding, (Window.currentRow if inclusive else -1)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
            aggs: Mapping[str, Agg], bucket: Column | str | None = None,
            inclusive: bool = True, backward: bool = False,
            reuse_input: bool = False) -> DataFrame:
    """Add one column per ``aggs`` entry: ``name -> (op, expression)``.

    Each new column holds ``op(expression)`` over the key's rows up to and including the
    current row in ``order`` (``inclusive=False`` stops before it; ``backward=True``
    looks at the rows after it instead). ``order`` must be a total order within a key.
    Null keys form one group, as in ``groupBy``.

    ``bucket`` must never decrease along ``order``. Without it the scan is one window
    per key, which is right only when no key is large. A bucket given as the name of an
    existing column is kept, so chained scans over the same keys share one partitioning
    and shuffle only once.

    A sliced scan reads its input twice (in-slice window and slice totals). With
    ``reuse_input`` (for inputs that are themselves expensive, such as an earlier scan),
    a sliced scan first writes its input once to the shared checkpoint folder.
    """
    keys = list(keys)
    order_cols = [_col(c) for c in order]
    if backward:
        # The rows after a row are the rows before it in the reversed order.
        order_cols = [c.desc() for c in order_cols]
    for op, _ in aggs.values():
        if op not in _LOCAL:
            raise ValueError(f"unsupported running aggregate {op!r}")
    lo, hi = _frame(inclusive)

    if bucket is None:
        w = (Window.partitionBy(*keys).orderBy(*order_cols) if keys
             else Window.orderBy(*order_cols)).rowsBetween(lo, hi)
        return df.withColumns({name: _LOCAL[op](expr).over(w)
                               for name, (op, expr) in aggs.items()})

    names = list(aggs)
    if reuse_input:
        df = materialize(df, "scan-input")
    if isinstance(bucket, str):
        b, data = bucket, df
    else:
        b, data = "_rf_b", df.withColumn("_rf_b", bucket)
    local_w = Window.partitionBy(*keys, b).orderBy(*order_cols).rowsBetween(lo, hi)
    local = data.withColumns({
        f"_rf_l{i}": _LOCAL[aggs[n][0]](aggs[n][1]).over(local_w) for i, n in enumerate(names)
    })

    # Slice totals aggregate the input directly: map-side partial aggregation over the
    # columns they need, so the summary shuffle carries one row per (key, slice, task).
    totals = data.groupBy(*keys, b).agg(*[
        _LOCAL[aggs[n][0]](aggs[n][1]).alias(f"_rf_t{i}") for i, n in enumerate(names)
    ])
    bucket_order = F.col(b).desc() if backward else F.col(b).asc()
    carry_w = (Window.partitionBy(*keys).orderBy(bucket_order) if keys
               else Window.orderBy(bucket_order)).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *[F.col(k).alias(f"_rf_k{j}") for j, k in enumerate(keys)],
        F.col(b).alias("_rf_cb"),
        *[_CARRY[aggs[n][0]](F.col(f"_rf_t{i}")).over(carry_w).alias(f"_rf_c{i}")
          for i, n in enumerate(names)],
    )
    cond = [local[b] == carry["_rf_cb"]]
    cond += [local[k].eqNullSafe(carry[f"_rf_k{j}"]) for j, k in enumerate(keys)]
    joined = local.join(carry, cond, "left")
    out = joined.withColumns({
        n: _combine(aggs[n][0], F.col(f"_rf_c{i}"), F.col(f"_rf_l{i}"))
        for i, n in enumerate(names)
    })
    drop = (["_rf_b"] if b == "_rf_b" else []) + ["_rf_cb"]
    drop += [f"_rf_k{j}" for j in range(len(keys))]
    drop += [f"_rf_{x}{i}" for x in "lc" for i in range(len(names))]
    return out.drop(*drop)


def id_bucket(column: Column | str, width: int) -> Column:
    """Slices of ``width`` consecutive values of an integer order column."""
    return F.floor(_col(column) / F.lit(width))


def time_bucket(column: Column | str, seconds: int) -> Column:
    """Slices of ``seconds`` of a timestamp order column, aligned to the epoch."""
    return F.floor(F.unix_micros(_col(column)) / F.lit(seconds * 1_000_000))


def millis_bucket(column: Column | str, millis: int) -> Column:
    """Slices of ``millis`` of an epoch-millisecond order column."""
    return F.floor(_col(column) / F.lit(millis))


def _row_struct(order: Sequence[Column | str], payload: Sequence[Column | str]) -> Column:
    fields = [_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(p).alias(p) if isinstance(p, str) else p for p in payload]
    return F.struct(*fields)


def last_row(order: Sequence[Column | str], *payload: Column | str,
             when: Column | None = None) -> Agg:
    """Aggregate picking the payload of the last row in ``order`` (where ``when`` holds).

    Payload columns given as names keep their names as struct fields; give expressions
    an alias.
    """
    value = _row_struct(order, payload)
    return ("max", value if when is None else F.when(when, value))


def first_row(order: Sequence[Column | str], *payload: Column | str,
              when: Column | None = None) -> Agg:
    """Aggregate picking the payload of the first row in ``order`` (where ``when`` holds)."""
    value = _row_struct(order, payload)
    return ("min", value if when is None else F.when(when, value))


def sized_slices(df: DataFrame, column: str, target_rows: int = 1_000_000,
                 kind: str = "time") -> Column | None:
    """A slice column for ``column`` whose width puts about ``target_rows`` rows in a slice.

    One small statistics job reads the approximate 1st and 99th percentiles and the count
    of the column (so a few far outliers do not stretch the slices) and picks the width,
    rounded up to a power of two. The width is then a constant of the plan, so every
    branch of a scan cuts the same slices. A key's rows in one slice are at most the
    slice's rows, so this bounds the work per task as the data grows. ``kind`` is
    ``"time"`` for timestamps (width in microseconds) or ``"int"`` for integer columns.
    Returns ``None`` (no slicing: one window per key) when all rows fit in one slice.
    """
    value = F.unix_micros(F.col(column)) if kind == "time" else F.col(column).cast("long")
    stats = df.select(F.percentile_approx(value, [0.01, 0.99], 10_000).alias("q"),
                      F.count(value).alias("n")).first()
    if stats is None or not stats["n"] or stats["n"] <= target_rows:
        return None
    width = 1
    if stats["q"] is not None:
        lo, hi = stats["q"]
        span = max(int(hi) - int(lo), 1)
        width = max(1, -(-span * target_rows // max(int(stats["n"] * 0.98), 1)))
    width = 1 << (width - 1).bit_length()
    return F.floor(value / F.lit(width))
