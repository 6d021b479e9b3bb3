"""Changelogs: producing retract and upsert streams from running counts, and folding them
back into the tables they describe.

Spark has no retract output mode, so changes are ordinary rows: ``is_add`` marks an add
or a retraction and ``(seq, pos)`` orders them (the retraction of an old value comes
before the add of the new one).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.operators.scan import running


def running_count(df: DataFrame, keys: Sequence[str], seq: str, column: str,
                  bucket: Column | None = None) -> DataFrame:
    """Add ``cnt`` (non-null ``column`` values so far) and ``_rows`` (rows so far)."""
    return running(df, keys, [seq], {"cnt": ("count", F.col(column)),
                                     "_rows": ("count", F.lit(1))}, bucket)


def upsert_changelog(df: DataFrame, keys: Sequence[str], seq: str, column: str,
                     bucket: Column | None = None) -> DataFrame:
    """One keyed upsert per row carrying the running count; no retractions."""
    return running_count(df, keys, seq, column, bucket).drop("_rows")


def retract_changelog(df: DataFrame, keys: Sequence[str], seq: str, column: str,
                      bucket: Column | None = None) -> DataFrame:
    """Retract changelog of the running count of non-null ``column`` per key.

    The key's first row adds its count; a later row that changes the count retracts the
    old count (``pos`` 1) and adds the new one (``pos`` 2); a row that leaves the count
    unchanged emits nothing. Returns keys, ``cnt``, ``is_add``, ``seq``, ``pos``.
    """
    counted = running_count(df, keys, seq, column, bucket)
    first = F.col("_rows") == 1
    changed = ~first & F.col(column).isNotNull()
    change = F.struct
    changes = F.when(first, F.array(change(F.col("cnt").alias("cnt"),
                                           F.lit(True).alias("is_add"),
                                           F.lit(1).alias("pos")))) \
        .when(changed, F.array(
            change((F.col("cnt") - 1).alias("cnt"), F.lit(False).alias("is_add"),
                   F.lit(1).alias("pos")),
            change(F.col("cnt").alias("cnt"), F.lit(True).alias("is_add"),
                   F.lit(2).alias("pos"))))
    out = counted.where(first | changed).select(
        *keys, F.col(seq).alias("seq"), F.inline(changes))
    return out.select(*keys, "cnt", "is_add", "seq", "pos")


def apply_retractions(changes: DataFrame, row: Sequence[str], order: Sequence[str],
                      is_add: str = "is_add") -> tuple[DataFrame, DataFrame]:
    """Fold adds and retractions into the table they describe.

    Each change adds or removes one copy of ``row``. A retraction of a copy that is not
    there is rejected (not applied). Returns ``(table, rejected)``; the table repeats each
    distinct row by its net count.

    Per distinct row, the applied count is the running sum of +1/-1 reflected at zero:
    a retraction is rejected exactly when the running sum falls below every earlier
    minimum (and below zero).
    """
    sign = F.when(F.col(is_add), F.lit(1)).otherwise(F.lit(-1))
    w = Window.partitionBy(*row).orderBy(*order)
    scanned = changes.withColumn("_s", F.sum(sign).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    scanned = scanned.withColumn("_floor", F.least(F.lit(0), F.min("_s").over(
        w.rowsBetween(Window.unboundedPreceding, -1))))
    scanned = scanned.withColumn("_floor", F.coalesce(F.col("_floor"), F.lit(0)))
    rejected = scanned.where(~F.col(is_add) & (F.col("_s") < F.col("_floor"))) \
        .drop("_s", "_floor")
    net = scanned.groupBy(*row).agg((F.sum(sign) - F.least(F.lit(0), F.min("_s")))
                                    .alias("_net"))
    table = net.where(F.col("_net") > 0).select(
        *row, F.explode(F.array_repeat(F.lit(1), F.col("_net").cast("int"))).alias("_one")) \
        .drop("_one")
    return table, rejected


def applied_retractions(changes: DataFrame, row: Sequence[str], order: Sequence[str],
                        is_add: str = "is_add") -> DataFrame:
    """The table that ``changes`` describe; fails on a retraction of a row that is not there."""
    table, rejected = apply_retractions(changes, row, order, is_add)
    problem = F.concat(F.lit("retraction of a missing row at "),
                       F.concat_ws(", ", *[F.col(o).cast("string") for o in order]))
    failing = [F.raise_error(problem).cast(table.schema[c].dataType).alias(c) for c in row]
    return table.unionByName(rejected.select(*failing))


def apply_upserts(changes: DataFrame, keys: Sequence[str], seq: str, is_delete: str,
                  values: Sequence[str]) -> DataFrame:
    """Keep each key's change with the largest ``seq``; keys whose last change is a delete
    are absent. Replaying any change any number of times gives the same table."""
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(
        F.col(is_delete).alias("_del"), *[F.col(v) for v in values], F.col(seq)),
        F.col(seq)).alias("_last"))
    return last.where(~F.col("_last._del")).select(
        *keys, *[F.col("_last")[v].alias(v) for v in values], F.col("_last")[seq].alias(seq))
