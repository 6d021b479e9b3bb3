"""Stateless row operators: projection, mapping, filtering, splitting, routing, merging.

All of them are narrow transformations (no shuffle) except ``key_by``, and they work
unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.text import split_drop_trailing, split_keep_empty, trim_spaces
from rillflow.session import ensure_checkpoint_dir


def project(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select and rename: ``{output name: column or expression}``."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(n)
                       for n, c in columns.items()])


def map_rows(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """One row in, one row out: add or replace columns."""
    return df.withColumns(dict(exprs))


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` matches a SQL LIKE pattern (case-sensitive)."""
    return df.where(F.col(column).like(pattern))


def flat_map_split(df: DataFrame, column: str, sep: str, trim: bool = True,
                   keep: Sequence[str] = (), position: str = "field_no",
                   token: str = "token") -> DataFrame:
    """One row per field of ``column`` split on ``sep`` (empty fields kept)."""
    parts = split_keep_empty(column, sep)
    out = df.select(*keep, F.posexplode(parts).alias("_pos", "_tok"))
    tok = trim_spaces("_tok") if trim else F.col("_tok")
    return out.select(*keep, (F.col("_pos") + 1).cast("int").alias(position), tok.alias(token))


def lateral_split(df: DataFrame, column: str, sep: str, keep: Sequence[str],
                  outer: bool = False, position: str = "token_no",
                  token: str = "token") -> DataFrame:
    """Join each row to the tokens of ``column``; with ``outer`` rows without one stay.

    Tokens follow JVM split rules (trailing empty tokens dropped).
    """
    parts = split_drop_trailing(column, sep)
    explode = F.posexplode_outer if outer else F.posexplode
    out = df.select(*keep, explode(parts).alias("_pos", token))
    return out.select(*keep, (F.col("_pos") + 1).cast("int").alias(position), token)


def key_by(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition so that rows with equal keys (nulls together) share a partition."""
    if partitions:
        return df.repartition(partitions, *keys)
    return df.repartition(*keys)


def side_output(df: DataFrame, routes: Mapping[str, tuple[Column | None, Mapping[str, Column]]]
                ) -> dict[str, DataFrame]:
    """Tagged outputs of one parent: ``{tag: (predicate or None, projection)}``.

    Each output is its own DataFrame; they share the parent's plan, so writing them in
    one ``foreachBatch`` or after ``persist`` computes the parent once.
    """
    out = {}
    for tag, (predicate, columns) in routes.items():
        part = df if predicate is None else df.where(predicate)
        out[tag] = part.select(*[c.alias(n) for n, c in columns.items()])
    return out


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge inputs of one shape, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def connect(left: DataFrame, right: DataFrame, left_fn: Callable[[DataFrame], DataFrame],
            right_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge two inputs of different shapes, each mapped by its own function."""
    return left_fn(left).unionByName(right_fn(right))


def iterate(df: DataFrame, step: Callable[[DataFrame], DataFrame], repeat_if: Column,
            max_rounds: int = 1000, checkpoint_every: int = 10) -> DataFrame:
    """Do-while feedback loop: apply ``step``; rows where ``repeat_if`` holds are emitted as
    ``feedback`` and stepped again, the others are emitted as ``output``.

    Adds ``round`` (from 1) and ``kind``. Each round is one DataFrame stage; lineage is cut
    with ``checkpoint()`` every few rounds (the session's checkpoint folder must be set).
    Raises when rows still loop after ``max_rounds``. Use a closed form instead when the
    step has one (see ``countdown``).
    """
    ensure_checkpoint_dir(df.sparkSession)
    emitted = []
    current = df
    for rnd in range(1, max_rounds + 1):
        stepped = step(current).withColumn("round", F.lit(rnd))
        if rnd % checkpoint_every == 0:
            stepped = stepped.checkpoint()
        emitted.append(stepped.where(~repeat_if).withColumn("kind", F.lit("output")))
        looping = stepped.where(repeat_if)
        emitted.append(looping.withColumn("kind", F.lit("feedback")))
        if looping.isEmpty():
            return union_all(*emitted)
        current = looping.drop("round")
    raise RuntimeError(f"rows still loop after {max_rounds} rounds")


def countdown(value: Column, step: int, floor: int) -> Column:
    """Closed form of the loop ``x -= step while x > floor`` (the step always runs once).

    Returns an array of ``struct(round, value, kind)``, one per emitted value: every value
    above ``floor`` is ``feedback`` and the first one at or below it is ``output``.
    """
    rounds = F.greatest(F.lit(1), F.ceil((value - F.lit(floor)) / F.lit(step)).cast("int"))
    seq = F.sequence(F.lit(1), rounds)
    return F.transform(seq, lambda k: F.struct(
        k.alias("round"),
        (value - k * F.lit(step)).cast("int").alias("value"),
        F.when(k == rounds, F.lit("output")).otherwise(F.lit("feedback")).alias("kind"),
    ))
