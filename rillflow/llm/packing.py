"""Packing token sequences for training: concatenate all documents and cut at fixed windows.

The first pass encodes the documents and numbers the tokens within each partition. The sums
of the partitions give every document its place in one long stream. The second pass cuts the
stream at multiples of the window; a document that crosses a boundary becomes several pieces.
Only the last sequence has padding.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.bpe import BytePairs
from rillflow.llm.words import WordEncoder, character_classes
from rillflow.session import materialize


def fast_encoder(tokenizer: str, classes) -> WordEncoder:
    """Encodes words in native code, where the ids of merged strings rise with their ranks."""
    pairs = BytePairs(tokenizer)
    if pairs.merged != sorted(pairs.merged):
        return pairs.encoder(classes)
    ranks = {text: i for i, text in pairs.strings.items() if text not in pairs.special}
    native = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    return WordEncoder(native._encode_single_piece, pairs.special, classes)


def token_stream(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, ids, tokens, first``: the ids of each document with ``end_id`` after them, as
    little-endian unsigned 32-bit integers, and the place of its first token among all tokens."""
    tokenizer, classes = Path(tokenizer_file).read_text(encoding="utf-8"), character_classes()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = fast_encoder(tokenizer, classes), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [i + end for i in encoder.texts((t.as_py() or "").encode() for t in rows.column(1))]
                tokens = [len(i) // 4 for i in ids]
                places = list(itertools.accumulate(tokens, initial=before))
                before = places.pop()
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array(tokens, pa.int64()),
                     pa.array(places, pa.int64()), pa.array([part] * len(ids), pa.int32())],
                    ["doc_id", "ids", "tokens", "place", "part"])

    encoded = materialize(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(run, "doc_id long, ids binary, tokens long, place long, part int"), "tokens")
    # One row per partition of the input, so one task adds them up and every task can hold them.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (encoded.groupBy("part").agg(F.sum("tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start")))
    return encoded.join(F.broadcast(parts), "part").select(
        "doc_id", "ids", "tokens", (F.col("start") + F.col("place")).alias("first"))


def pack(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``start`` is the piece's place in its document, ``offset`` its place in its sequence of
    ``window`` tokens. Null and empty texts give a single ``end_id``. Repeated rows are packed
    as often as they are given, texts of any length are cut into as many pieces as they need,
    an empty table gives no pieces, and other columns are not read.
    """
    first, after = F.col("first"), F.col("first") + F.col("tokens")
    low = F.greatest(first, F.col("sequence_id") * window)
    high = F.least(after, (F.col("sequence_id") + 1) * window)
    pieces = (token_stream(docs, tokenizer_file, end_id, id_col, text_col)
              .select("*", F.explode(F.sequence(F.floor(first / window), F.floor((after - 1) / window)))
                      .alias("sequence_id")))
    return pieces.select(
        "doc_id", (low - first).alias("start"), (high - low).alias("length"),
        F.substring("ids", (low - first).cast("int") * 4 + 1, (high - low).cast("int") * 4).alias("ids"),
        F.col("tokens").alias("doc_tokens"), "sequence_id",
        (low - F.col("sequence_id") * window).alias("offset"))
