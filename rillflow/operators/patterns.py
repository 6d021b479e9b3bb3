"""Event patterns over ordered rows, with predicates given as Columns.

``next_match``: a ``first`` row immediately followed by a ``then`` row (optionally within
a time bound). ``followed_by``: each ``first`` row paired with the next ``then`` row, any
rows between. ``one_or_more``: maximal runs of ``run`` rows directly followed by one
``then`` row (``A+ B``), without overlap.

All are scans (``scan.running``) or aggregates keyed by run, so they work per key or
over all rows (empty ``keys``) without sending a key, or everything, to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.scan import first_row, running
from rillflow.session import materialize


def next_match(df: DataFrame, keys: Sequence[str], order: Sequence[str], first: Column,
               then: Column, payload: Sequence[str], within: Column | None = None,
               bucket: Column | None = None) -> DataFrame:
    """Rows where ``first`` holds and the next row of the key satisfies ``then``.

    Adds ``nxt``, the next row's ``payload`` as a struct. ``within(cur, nxt)`` may add a
    bound, written against the columns ``cur_<name>`` and ``nxt.<name>``.
    """
    data = df.withColumn("_then", F.coalesce(then, F.lit(False))) \
        .withColumn("_first", F.coalesce(first, F.lit(False)))
    nxt = running(data, keys, order,
                  {"nxt": first_row(order, "_then", *payload)}, bucket,
                  inclusive=False, backward=True)
    cond = F.col("_first") & F.coalesce(F.col("nxt._then"), F.lit(False))
    if within is not None:
        cond = cond & within
    return nxt.where(cond).drop("_then", "_first")


def followed_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], first: Column,
                then: Column, payload: Sequence[str],
                bucket: Column | None = None) -> DataFrame:
    """Each ``first`` row with the first later ``then`` row of the key (``nxt``)."""
    data = df.withColumn("_then", F.coalesce(then, F.lit(False)))
    nxt = running(data, keys, order,
                  {"nxt": first_row(order, *payload, when=F.col("_then"))}, bucket,
                  inclusive=False, backward=True)
    return nxt.where(F.coalesce(first, F.lit(False)) & F.col("nxt").isNotNull()) \
        .drop("_then")


def one_or_more(df: DataFrame, keys: Sequence[str], order: Sequence[str], run: Column,
                then: Column, run_payload: Sequence[str], then_payload: Mapping[str, Column],
                bucket: Column | None = None) -> DataFrame:
    """``A+ B``: a maximal run of ``run`` rows whose next row satisfies ``then``.

    ``run`` and ``then`` must exclude each other. Every non-run row opens a new run id
    (a running count); the run rows directly before a ``then`` row share the id just below
    the ``then`` row's, so matches are a join of ``then`` rows with run summaries and
    never overlap. Returns keys, ``a_count``, ``last_a`` (the last run row's payload) and
    the ``then`` row's payload.
    """
    data = df.withColumn("_a", F.coalesce(run, F.lit(False))) \
        .withColumn("_b", F.coalesce(then, F.lit(False)))
    ids = running(data, keys, order, {"_rid": ("sum", (~F.col("_a")).cast("bigint"))},
                  bucket)
    if bucket is not None:
        # Runs and heads both read the numbered rows: write them once at scale.
        ids = materialize(ids, "pattern-runs")
    runs = ids.where(F.col("_a")).groupBy(*[F.col(k).alias(f"_k{i}") for i, k in
                                            enumerate(keys)], F.col("_rid").alias("_run")) \
        .agg(F.count(F.lit(1)).alias("a_count"),
             F.max(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                            *[F.col(p) for p in run_payload])).alias("last_a"))
    heads = ids.where(F.col("_b")).select(
        *keys, *[c.alias(n) for n, c in then_payload.items()],
        (F.col("_rid") - 1).alias("_want"))
    cond = [heads["_want"] == runs["_run"]]
    cond += [heads[k].eqNullSafe(runs[f"_k{i}"]) for i, k in enumerate(keys)]
    return heads.join(runs, cond, "inner").select(*keys, "a_count", "last_a",
                                                   *then_payload)
