"""Byte-pair encoding and decoding of whole texts with the vocabulary of a tokenizer file.

A word's bytes form a doubly linked list of symbols. A priority queue holds the ranks of the
merges that neighbours allow; the lowest rank merges first, the leftmost among equals, and
entries whose symbols have merged meanwhile are skipped. Decoding concatenates vocabulary
strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.words import WordEncoder, byte_level_settings, character_classes, special_tokens


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Vocabulary and merges of one tokenizer."""

    def __init__(self, tokenizer: str):
        settings = byte_level_settings(tokenizer)
        vocab, as_byte = settings["model"]["vocab"], byte_characters()
        self.special = special_tokens(settings)
        self.strings = {i: bytes(as_byte[c] for c in token) for token, i in vocab.items()}
        self.strings |= {i: text for text, i in self.special.items()}
        self.byte_ids = [0] * 256
        for char, byte in as_byte.items():
            self.byte_ids[byte] = vocab[char]
        self.ranks, self.merged = {}, []
        for rank, merge in enumerate(settings["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])

    def word(self, word: bytes) -> list[int]:
        """Ids of one word."""
        symbols = [self.byte_ids[b] for b in word]
        n, rank_of = len(symbols), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [rank * n + i for i, pair in enumerate(zip(symbols, symbols[1:]))
                 if (rank := rank_of(pair)) is not None]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), n)
            j = after[i]
            if j == n or rank_of((symbols[i], symbols[j])) != rank:
                continue  # one of the two has merged since
            symbols[i], symbols[j] = merged, _ = self.merged[rank], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of((merged, symbols[k]))) is not None:
                    heappush(queue, rank * n + i)
            if (h := before[i]) >= 0 and (rank := rank_of((symbols[h], merged))) is not None:
                heappush(queue, rank * n + h)
        return [s for s in symbols if s >= 0]

    def encoder(self, classes: np.ndarray) -> WordEncoder:
        return WordEncoder(self.word, self.special, classes)

    def decode(self, ids: bytes) -> str:
        """The text of id bytes; bytes that are not UTF-8 become replacement characters."""
        strings = map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(strings).decode("utf-8", "replace")


def encode_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` per row: token ids as little-endian unsigned 32-bit integers, and
    the text they decode to.

    Null texts count as empty and give no ids. The strings of special tokens in a text become
    those tokens. Texts of any length are encoded whole, in blocks. Repeated rows repeat their
    result, an empty table gives none, and other columns are not read. The tokenizer file is
    read where the query is built, not on executors.
    """
    tokenizer, classes = Path(tokenizer_file).read_text(encoding="utf-8"), character_classes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(tokenizer)
        encoder = pairs.encoder(classes)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = list(encoder.texts((t.as_py() or "").encode() for t in rows.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array(map(pairs.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, ids binary, decoded string")
