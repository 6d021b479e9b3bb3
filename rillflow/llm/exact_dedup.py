"""Exact de-duplication of texts, safe against very frequent texts.

Texts count as equal when they are the same after lower-casing A-Z. Equal texts are
combined three times: inside each task before anything moves, then within a digest and
salt, then across the salts of a digest. Every step groups by the whole text as well as by
its digest, so two texts that only share a digest are never merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.session import materialize


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def _with_digest(docs: DataFrame, id_col: str, text_col: str,
                 digest: Callable[[bytes], bytes], with_text: bool) -> DataFrame:
    """``doc_id, digest`` and, if asked for, the normalised text as ``content``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.ascii_lower(pc.fill_null(batch.column(1), "")).cast(pa.binary())
            columns = [batch.column(0), pa.array([digest(t.as_py()) for t in text], pa.binary())]
            names = ["doc_id", "digest"]
            if with_text:
                columns.append(text)
                names.append("content")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, digest binary" + ", content binary" * with_text)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = 16,
                     digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id`` (largest id among equal texts),
    ``group_size``, ``kept`` and the ``digest`` of the normalised text.

    A null text counts as empty. Rows without an id are counted in their group but only
    stay when no row of the group has an id. Rows that repeat id and text are one document
    given twice: all of them are marked as kept. An empty table gives an empty result.
    Other columns of ``docs`` are not read, whatever their names.
    """
    content = _with_digest(docs, id_col, text_col, digest, with_text=True)
    salted = (content
              .groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "content")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    winners = (salted.groupBy("digest", "content")
               .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    # A digest that several texts share keeps those texts beside it; normally none does.
    texts = (winners.groupBy("digest")
             .agg(F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"),
                  F.sum("group_size").alias("group_size")))
    texts = materialize(texts, "text-groups")

    ids = _with_digest(docs, id_col, text_col, digest, with_text=False)
    alone = texts.where("texts = 1").drop("texts")
    found = ids.join(alone, "digest")
    shared = texts.where("texts > 1").select("digest")
    if not shared.isEmpty():
        found = found.unionByName(
            content.join(shared, "digest", "left_semi")
            .join(winners.join(shared, "digest", "left_semi"), ["digest", "content"])
            .drop("content"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
