"""Splitting text into the words of byte-level BPE tokenizers, a block of texts at a time.

A word is what the usual byte-level pattern matches: a contraction ('s 't 're 've 'm 'll
'd), or letters, digits or other signs with at most one space before them, or white space.
Words repeat far more often than texts do, so each distinct word is encoded once per task.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import regex

BLOCK = 1 << 20  # bytes split at a time
MOST_WORDS = 400_000  # distinct words whose ids a task remembers
OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
SAFE_CUT = re.compile(rb"(?<=[A-Za-z]) (?=[A-Za-z])")  # here a word starts, whatever surrounds it


def character_classes() -> np.ndarray:
    """Class of every Unicode character, as the word pattern tells them apart."""
    classes = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for run in regex.finditer(pattern, every):
            for char in run[0]:
                classes[ord(char)] = kind
    return classes


def word_starts(joined: bytes, starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Offsets at which words start in UTF-8 bytes ``joined``, made of the texts at ``starts``."""
    text = np.frombuffer(joined, np.uint8)
    kind = np.frombuffer(bytearray(joined.translate(classes[:256].tobytes())), np.uint8)
    lead = np.flatnonzero(text >= 0xC0)
    if len(lead):
        byte = [text[np.minimum(lead + i, len(text) - 1)].astype(np.int32) & 0x3F for i in range(4)]
        first = text[lead]
        char = np.where(first < 0xE0, (byte[0] & 0x1F) << 6 | byte[1],
                        np.where(first < 0xF0, (byte[0] & 0x0F) << 12 | byte[1] << 6 | byte[2],
                                 (byte[0] & 0x07) << 18 | byte[1] << 12 | byte[2] << 6 | byte[3]))
        kind[lead] = classes[char]
        for i, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
            longer = lead[first >= least]
            kind[longer + i] = kind[longer]
    start = np.r_[True, kind[1:] != kind[:-1]]
    start[starts] = True
    opened = np.zeros(len(text), bool)
    opened[starts] = True

    # The last white space before something else starts a word; a plain space joins what follows.
    after = np.flatnonzero(start[1:] & ~opened[1:] & (kind[:-1] == SPACE) & (kind[1:] != SPACE)) + 1
    last = after - 1
    while len(inside := np.flatnonzero((text[last] & 0xC0) == 0x80)):
        last[inside] -= 1
    start[last] = True
    start[after[text[last] == 0x20]] = False

    quote = np.flatnonzero(start & (text == 0x27))
    for tail in CONTRACTIONS:
        at = quote[quote + len(tail) < len(text)]
        for i, byte in enumerate(tail, 1):
            at = at[(text[at + i] == byte) & ~opened[at + i]]
        start[at + 1] = False
        end = at + 1 + len(tail)
        start[end[end < len(text)]] = True
    return np.flatnonzero(start)


def _pieces(text: bytes, special: re.Pattern | None) -> Iterator[tuple[bytes, bool]]:
    """The text in pieces of about a block, and whether each is a special token."""
    for i, part in enumerate(special.split(text) if special and special.search(text) else [text]):
        at = 0
        while not i % 2 and len(part) - at > 2 * BLOCK and (cut := SAFE_CUT.search(part, at + BLOCK)):
            yield part[at:cut.start()], False
            at = cut.start()
        if part:
            yield part[at:], bool(i % 2)


class Known(dict):
    """Id bytes by word, encoded when first asked for."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = array("I", self.encode(word)).tobytes()
        return ids


class WordEncoder:
    """Encodes texts as the ids of their words; ids are little-endian unsigned 32-bit bytes.

    ``encode`` gives the ids of one word.
    """

    def __init__(self, encode: Callable[[bytes], list[int]], special: dict[bytes, int],
                 classes: np.ndarray):
        self.known, self.classes = Known(encode), classes
        self.special = {text: i.to_bytes(4, "little") for text, i in special.items()}
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self.pattern = re.compile(b"(" + b"|".join(longest_first) + b")") if special else None

    def _block(self, pieces: list[bytes]) -> list[bytes]:
        joined = b"".join(pieces)
        ends = np.cumsum([len(p) for p in pieces])
        cuts = word_starts(joined, np.r_[0, ends[:-1]], self.classes)
        owner = np.searchsorted(cuts, np.r_[0, ends]).tolist()
        cuts = cuts.tolist()
        words = [joined[a:b] for a, b in zip(cuts, [*cuts[1:], len(joined)], strict=True)]
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        ids = list(map(self.known.__getitem__, words))
        return [b"".join(ids[a:b]) for a, b in zip(owner, owner[1:])]

    def texts(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The id bytes of each text, in order."""
        waiting: list[tuple[int, bytes]] = []  # text number, piece
        done: list[list[bytes]] = []
        size = 0

        def flush() -> None:
            for (at, _), ids in zip(waiting, self._block([p for _, p in waiting]), strict=True):
                done[at].append(ids)

        for text in texts:
            done.append([])
            for piece, is_special in _pieces(text, self.pattern):
                if is_special:
                    if waiting:
                        flush()
                    waiting, size = [], 0
                    done[-1].append(self.special[piece])
                else:
                    waiting.append((len(done) - 1, piece))
                    size += len(piece)
            if size > BLOCK:
                flush()
                yield from map(b"".join, done)
                waiting, done, size = [], [], 0
        if waiting:
            flush()
        yield from map(b"".join, done)


def byte_level_settings(tokenizer: str) -> dict:
    """The parsed JSON of a tokenizer, if it is plain byte-level BPE; ValueError if not."""
    settings = json.loads(tokenizer)
    split, model = settings["pre_tokenizer"] or {}, settings["model"]
    if (settings["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True) or model["type"] != "BPE" or model.get("ignore_merges")
            or model.get("dropout") or any(t["lstrip"] or t["rstrip"] or t["single_word"]
                                           for t in settings["added_tokens"])):
        raise ValueError("the tokenizer is not plain byte-level BPE")
    return settings


def special_tokens(settings: dict) -> dict[bytes, int]:
    return {t["content"].encode(): t["id"] for t in settings["added_tokens"]}
