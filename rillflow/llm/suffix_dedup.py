"""Removing long byte strings that an earlier document holds too, with suffix arrays in levels.

The strings that may repeat are sorted batch by batch. Each new batch gets its own suffix
array and is scanned against the levels of the index, whose sizes grow geometrically: levels
of equal size are merged into the next one, so that a string is merged only a logarithmic
number of times.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from rillflow.llm.passages import CHUNK, Stretch, cut_repeated

BATCH = 50_000  # windows in a new suffix array
BYTE_HASHES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class SuffixLevels:
    """Sorted windows with the smallest document that holds each, in levels of growing size."""

    capacity = 200_000

    def __init__(self, window: int):
        self.window = window
        self.levels: list[tuple[np.ndarray, np.ndarray] | None] = []

    @staticmethod
    def _sorted(strings: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix array of the strings: each once, with its smallest document."""
        order = np.argsort(strings, kind="stable")
        strings, docs = strings[order], docs[order]
        first = np.flatnonzero(np.r_[True, strings[1:] != strings[:-1]])
        return strings[first], np.minimum.reduceat(docs, first)

    def _scan(self, strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Adds one batch; whether each string stands in a document with a smaller id."""
        new = self._sorted(strings, docs)
        found = np.zeros(len(strings), bool)
        for level, least in filter(None, [new, *self.levels]):
            at = np.minimum(np.searchsorted(level, strings), len(level) - 1)
            found |= (level[at] == strings) & (least[at] < docs)
        size = 0
        while size < len(self.levels) and self.levels[size]:
            held = self.levels[size]
            new = self._sorted(np.concatenate([held[0], new[0]]), np.concatenate([held[1], new[1]]))
            self.levels[size] = None
            size += 1
        self.levels[size:size + 1] = [new]
        return found

    def add(self, stretches: list[Stretch]) -> list[np.ndarray]:
        """Whether each window of each stretch stands in a document with a smaller id. The
        stretches of later calls must not come from smaller documents."""
        out, at = [], 0
        while at < len(stretches):
            held, size = [], 0
            while at < len(stretches) and size < BATCH:
                held.append(stretches[at])
                size, at = size + held[-1][2], at + 1
            counts = [s[2] for s in held]
            joined = np.frombuffer(b"".join(s[3] for s in held), np.uint8)
            begin = np.cumsum([0, *(len(s[3]) for s in held)])[:-1]
            place = np.repeat(begin - np.cumsum([0, *counts])[:-1], counts) + np.arange(size)
            strings = np.lib.stride_tricks.sliding_window_view(joined, self.window)[place]
            strings = np.ascontiguousarray(strings).view(f"S{self.window}").ravel()
            found = self._scan(strings, np.repeat([s[0] for s in held], counts))
            out += np.split(found, np.cumsum(counts)[:-1])
        return out


def remove_repeated_bytes(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per row: the text's UTF-8 bytes without every
    byte covered by a string of ``window`` bytes that also starts in a document with a smaller id.

    Matches never cross documents, and all are judged on the input. ``n_spans`` counts the
    removed runs. Null texts count as empty. Rows without an id stay whole and remove nothing
    elsewhere. Rows that repeat an id with its text don't remove each other. An empty table
    gives no rows, and other columns are not read.
    """
    if not 32 <= window <= CHUNK:
        raise ValueError("the window must have 32 bytes or more")

    def hashed(text: bytes) -> np.ndarray:
        return BYTE_HASHES[np.frombuffer(text, np.uint8)]

    def content(text: bytes):
        return lambda start, end: text[start:end]

    def cut(text: bytes, gone: np.ndarray) -> tuple[int, int, int, bytes]:
        runs = np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) > 0)
        return len(text), int(gone.sum()), int(runs), np.frombuffer(text, np.uint8)[~gone].tobytes()

    return cut_repeated(docs, window, 16, hashed, content, lambda: SuffixLevels(window), False, cut, len,
                        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", id_col, text_col)
