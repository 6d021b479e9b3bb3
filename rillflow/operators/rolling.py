"""Running aggregates: one output row per input row, over the key's rows so far.

All are built on ``scan.running``; pass a ``bucket`` (a slice of the order column) so a
hot key is scanned in parallel slices rather than in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.operators.scan import first_row, running


def rolling_sum(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                out: str = "run_sum", bucket: Column | None = None) -> DataFrame:
    """Running total of non-null ``value`` as BIGINT; null while all are null."""
    return running(df, keys, order, {out: ("sum", F.col(value).cast("bigint"))}, bucket)


def rolling_min(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                out: str = "run_min", first_fields: Sequence[str] = (),
                bucket: Column | None = None) -> DataFrame:
    """Running minimum; ``first_fields`` are taken from the key's first row."""
    return _extreme(df, keys, value, order, out, "min", first_fields, bucket)


def rolling_max(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                out: str = "run_max", first_fields: Sequence[str] = (),
                bucket: Column | None = None) -> DataFrame:
    """Running maximum; ``first_fields`` are taken from the key's first row."""
    return _extreme(df, keys, value, order, out, "max", first_fields, bucket)


def _extreme(df, keys, value, order, out, op, first_fields, bucket):
    aggs = {out: (op, F.col(value))}
    if first_fields:
        aggs["_first"] = first_row(order, *first_fields)
    res = running(df, keys, order, aggs, bucket)
    if first_fields:
        res = res.withColumns({f"first_{f}": F.col("_first")[f] for f in first_fields})
        res = res.drop("_first")
    return res


def rolling_min_by(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                   payload: Sequence[str], out: str = "picked",
                   bucket: Column | None = None) -> DataFrame:
    """The row (``payload`` fields) holding the smallest ``value`` so far; the earliest wins
    ties and rows with a null value are never picked. ``out`` is a struct column."""
    pick = F.when(F.col(value).isNotNull(), F.struct(
        F.col(value).alias("_v"), *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(p) for p in payload]))
    return running(df, keys, order, {out: ("min", pick)}, bucket)


def rolling_max_by(df: DataFrame, keys: Sequence[str], value: str, order: str,
                   payload: Sequence[str], out: str = "picked", ties: str = "first",
                   bucket: Column | None = None) -> DataFrame:
    """The row holding the largest ``value`` so far; ``ties`` gives equal values to the
    ``first`` or the ``last`` such row. ``order`` is one integral column."""
    tie = -F.col(order) if ties == "first" else F.col(order)
    pick = F.when(F.col(value).isNotNull(), F.struct(
        F.col(value).alias("_v"), tie.alias("_tie"), *[F.col(p) for p in payload]))
    return running(df, keys, [order], {out: ("max", pick)}, bucket)


def rolling_avg(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                out: str = "run_avg", bucket: Column | None = None) -> DataFrame:
    """Running mean of non-null ``value`` as DOUBLE; null while all are null."""
    res = running(df, keys, order, {"_s": ("sum", F.col(value).cast("bigint")),
                                     "_n": ("count", F.col(value))}, bucket)
    return res.withColumn(out, F.when(F.col("_n") > 0, F.col("_s") / F.col("_n"))) \
        .drop("_s", "_n")


def rolling_reduce(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   fn: Callable[[dict, dict], dict], seed: Callable[[dict], dict],
                   schema: T.StructType | str, partitions: int | None = None,
                   merge: Callable[[dict, dict], dict] | None = None, bucket: Column | None = None) -> DataFrame:
    """Running user-supplied reduce, for reduce functions with no built-in equivalent.

    ``seed(row)`` makes the accumulator from a key's first row and ``fn(acc, row)`` folds
    each later row; every row emits its accumulator as one output row of ``schema``.
    Each task folds its keys in one streaming pass (constant memory per key).

    With ``merge(acc, later_acc)`` and a ``bucket``, which must never decrease along ``order``, a
    key's rows are folded in slices at the same time: first each slice by itself, then the
    accumulators of the slices, and last the rows again with what came before their slice.
    Prefer ``scan.running`` whenever the reduce is a sum, count, min or max.
    """
    names = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).names

    def known(row: dict) -> dict:
        return {k: None if not isinstance(v, (list, dict)) and pd.isna(v) else v for k, v in row.items()}

    def folded(rows: DataFrame, groups: Sequence[str], step, first, out_schema, last_only: bool = False) -> DataFrame:
        """Rows of the accumulators, as ``step`` and ``first`` give them for each group in order."""
        out = (out_schema if isinstance(out_schema, T.StructType) else T.StructType.fromDDL(out_schema)).names

        def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            group, acc = None, None
            for pdf in batches:
                found = []
                for row in map(known, pdf.to_dict("records")):
                    now = tuple(row[g] for g in groups)
                    if last_only and group is not None and now != group:
                        found.append(acc)
                    acc = step(acc, row) if now == group else first(row)
                    group = now
                    if not last_only:
                        found.append(acc)
                yield pd.DataFrame(found, columns=out, dtype=object)
            if last_only and group is not None:
                yield pd.DataFrame([acc], columns=out, dtype=object)

        return rows.mapInPandas(fold, out_schema)

    def dealt(rows: DataFrame, groups: Sequence[str], *then: str) -> DataFrame:
        part = rows.repartition(partitions, *groups) if partitions else rows.repartition(*groups)
        return part.sortWithinPartitions(*groups, *then)

    if merge is None or bucket is None:
        return folded(dealt(df, keys, *order), keys, fn, seed, schema)

    sliced = df.withColumn("_slice", bucket)
    slices = [*keys, "_slice"]
    held = T.StructType([*[T.StructField(f"_k{i}", df.schema[k].dataType) for i, k in enumerate(keys)],
                         T.StructField("_s", sliced.schema["_slice"].dataType),
                         *[T.StructField(f"_a_{f.name}", f.dataType) for f in (
                             T.StructType.fromDDL(schema) if isinstance(schema, str) else schema)]])

    def packed(row: dict, acc: dict) -> dict:
        return {f"_k{i}": row[k] for i, k in enumerate(keys)} | {"_s": row["_slice"]} | {f"_a_{n}": acc[n] for n in names}

    def opened(row: dict) -> dict:
        return {n: row[f"_a_{n}"] for n in names}

    totals = folded(dealt(sliced, slices, *order), slices, lambda acc, row: packed(row, fn(opened(acc), row)),
                    lambda row: packed(row, seed(row)), held, last_only=True)
    key_names = [f"_k{i}" for i in range(len(keys))]
    sums = folded(dealt(totals, key_names, "_s"), key_names,
                  lambda acc, row: row | {f"_a_{n}": v for n, v in merge(opened(acc), opened(row)).items()}, lambda row: row, held)
    before = Window.partitionBy(*key_names).orderBy("_s")
    carried = sums.select(*key_names, "_s", F.row_number().over(before).alias("_nth"),
                          *[F.lag(f"_a_{n}").over(before).alias(f"_a_{n}") for n in names])
    same = [sliced[k].eqNullSafe(carried[f"_k{i}"]) for i, k in enumerate(keys)]
    joined = sliced.join(carried, [*same, sliced["_slice"].eqNullSafe(carried["_s"])])
    return folded(dealt(joined, slices, *order), slices, fn,
                  lambda row: seed(row) if row["_nth"] == 1 else fn(opened(row), row), schema)
