"""Removing long word sequences that stand earlier in the corpus, with suffix automata.

The passages that may repeat are dealt into shards by content. For each shard a suffix
automaton of the passages seen so far reads the next one and tells, word by word, how long a
sequence ending there it knows (the matching statistics); where that reaches the window, the
words are removed. A shard's automaton stays in the task that reads the shard, so nothing
that grows with the corpus is broadcast.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from rillflow.llm.passages import Stretch, cut_repeated


class SuffixAutomaton:
    """Recognises every word sequence of the texts added; a state is a set of end positions."""

    capacity = 20_000

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _extend(self, last: int, word: bytes) -> int:
        """The state for the text so far, which ``last`` stands for, with one more word."""
        after, link, length = self.next, self.link, self.length
        if word in after[last]:
            known = after[last][word]
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        new = len(after)
        after.append({})
        link.append(0)
        length.append(length[last] + 1)
        while last >= 0 and word not in after[last]:
            after[last][word] = new
            last = link[last]
        if last >= 0:
            known = after[last][word]
            link[new] = known if length[known] == length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        """A state of its own for the shorter sequences of ``known``."""
        copy = len(self.next)
        self.next.append(self.next[known].copy())
        self.link.append(self.link[known])
        self.length.append(self.length[last] + 1)
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word, the length of the longest known sequence that ends with it."""
        state = size = 0
        out = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            out.append(size)
        return out

    def add(self, stretches: list[Stretch]) -> list[np.ndarray]:
        """Whether each window of each stretch stands in one added before it."""
        out = []
        for _, _, _, content in stretches:
            words = content.split(b" ")
            out.append(np.array(self.matches(words)[self.window - 1:]) >= self.window)
            last = 0
            for word in words:
                last = self._extend(last, word)
        return out


def remove_repeated_words(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` per row: the text's words, joined by single spaces,
    without every word covered by a sequence of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one; all sequences
    are judged on the input. Words are what ASCII white space parts. Null texts have no
    words. Rows without an id stay whole and remove nothing elsewhere. Rows that repeat an
    id with its text lose what a single row would lose, or more: the copy counts as a later
    part of the document. An empty table gives no rows, and other columns are not read.
    """
    if window < 12:
        raise ValueError("the window must have 12 words or more")

    def hashed(text: bytes) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64)

    def content(text: bytes):
        words = text.split()
        return lambda start, end: b" ".join(words[start:end])

    def cut(text: bytes, gone: np.ndarray) -> tuple[int, int, str]:
        return len(gone), int(gone.sum()), b" ".join(compress(text.split(), ~gone)).decode()

    return cut_repeated(docs, window, 8, hashed, content, lambda: SuffixAutomaton(window), True, cut,
                        lambda text: len(text.split()),
                        "doc_id long, n_words long, n_removed long, kept string", id_col, text_col)
