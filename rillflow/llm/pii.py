"""Personal data in texts: fixed patterns, and a conditional random field for the rest.

Patterns find e-mail addresses, IPv4 addresses, payment cards and international phone
numbers. A linear-chain conditional random field over the shapes of words adds contacts and
secrets written in other ways. It is trained on a small labelled table and decoded with
Viterbi's algorithm, many lines at a time; one line is one chain.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ("email", "ip", "card", "phone")
MODEL_KINDS = ("contact", "secret")
LABELS = ("other", *MODEL_KINDS)
SHAPES = 1 << 12  # word shapes are hashed to so many features
BLOCK = 1 << 20  # bytes decoded at a time

#: Labelled lines, all made up: [kind|text] marks a span of that kind.
EXAMPLES = """
call me on [contact|(017) 555-7713] after lunch
her office is [contact|(212) 555-0146], ask for the front desk
mobile [contact|555-867-5309] or leave a note
fax: [contact|020 7946 0958] and phone [contact|020 7946 0991]
the old number was [contact|555 0199 213] until May
you can ring [contact|0171-555-0122] at any time
reach the clinic at [contact|(044) 555-1290].
dial [contact|(030) 555-8812] for the duty nurse
write to [contact|jane(at)example.org] or drop by
mail [contact|bob[at]example.com] with the details
send it to [contact|info(at)mail.example.net] today
contact [contact|sam@localhost] on the test machine
token = [secret|"b44e15e09fd311c3cf3163b66d5a9875b883d8ce"] was left in the file
TOKEN = [secret|"9233A8ECF7C5B09FE5949719B6B82BC439E9329B"] in capitals
key: [secret|a8f5f167f44f4964e6c998dee827110c] please rotate
the api key is [secret|sk4f9a8b7c6d5e4f3a2b1c0d9e8f7a6b] for now
password reset with [secret|d41d8cd98f00b204e9800998ecf8427e] failed
secret [secret|"04dbebab91ab85687d33eeaaf9ac699e1188f962"] and nothing more
the meeting is at 10:30 in room 214 on 2024-05-17
we sold 1,250 units for 3,499.50 in 2023 and 980 in 2022
chapter 12, pages 104-118, gives the proof
order 9807915762804491 shipped on 12/05/2021
order number 427004852 is late, see item 77-1024
version 3.11.2 fixed 14 bugs (see 4.2 and 4.3)
the score was 3-2 after 90 minutes (2-1 at half time)
"well," she said, "that is the end of it"
it costs 15% more than in 1999 (or so they say)
x = 12 and y = "blue" are the defaults
the ISBN is 978-3-16-148410-0 for the second edition
from 1914-1918 and 1939-1945 the mill stood still
A-Z and a-z are letters; 0-9 are digits
NOTHING!! TO!! SEE!! HERE!! 2024!!
words### with*** odd&&& signs$$$ and%%% more###
the | table | has | four | columns | 12 | 7
flight BA2490 leaves gate B42 at 7:05
see section 4(b), clause 12(a) and note (iii)
the quick brown fox jumps over the lazy dog.
Read more at the end of the page
mix 200g flour with 3 eggs and 1/2 cup of milk
serial AB-1234-X and model T1000 are in stock
written to bob at the office, copy to jane
a long-term, state-of-the-art, well-known plan
SSlich and MCdonald are typing errors, PDFs and URLs are not
Two CDs, a few DVDs and an iPhone. SSerbe too.
"""

_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        else:
            done = at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and start."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256
                                                                  for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _kinds_of_bytes() -> bytes:
    """Class of each byte: 0 white space, 1 lower case and beyond ASCII, 2 upper case, 3 digit, then signs."""
    signs = {s: 4 + i for i, s in enumerate("@.-+([:/,\"=")} | {")": 8, "]": 9}
    return bytes(0 if b in b" \t\n\v\f\r" else 1 if b >= 128 or 97 <= b <= 122 else 2 if 65 <= b <= 90
                 else 3 if 48 <= b <= 57 else signs.get(chr(b), 15) for b in range(256))


KINDS = _kinds_of_bytes()


def word_shapes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and shape of every word. A shape tells the classes of the runs of characters
    in a word, and whether each is 1, 2, 3 to 5, 6 to 11 or more characters long. Of a word with
    more than eight runs it only tells which classes the word has."""
    kind = np.frombuffer(text.translate(KINDS), np.uint8)
    run = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]]) if len(kind) else np.zeros(0, np.int64)
    length, kind = np.diff(np.r_[run, len(kind)]), kind[run].astype(np.uint64)
    full = kind > 0
    if not full.any():
        return (np.zeros(0, np.int64),) * 3
    first = full & np.r_[True, ~full[:-1]]
    number = np.cumsum(first) - 1
    at = np.flatnonzero(first)
    place = (np.arange(len(run)) - at[np.maximum(number, 0)]).astype(np.uint64)
    size = np.searchsorted([2, 3, 6, 12], length, side="right").astype(np.uint64)
    mixed = (kind * np.uint64(8) + size + place * np.uint64(128) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = np.where(full, mixed ^ (mixed >> np.uint64(31)), np.uint64(0))
    classes = np.bitwise_or.reduceat(np.where(full, np.uint64(1) << kind, np.uint64(0)), at)
    sums = np.where(np.add.reduceat(full, at, dtype=np.int64) > 8, classes, np.add.reduceat(mixed, at))
    sums = sums * np.uint64(0xBF58476D1CE4E5B9)
    ends = np.maximum.reduceat(np.where(full, run + length, 0), at)
    return run[at], ends, ((sums ^ sums >> np.uint64(29)) * np.uint64(0x94D049BB133111EB) >> np.uint64(52)).astype(np.int64)


class ShapeTagger:
    """Linear-chain conditional random field: every label has a weight for the shapes of a word
    and of its neighbours, and for the label before."""

    def __init__(self) -> None:
        self.weights = np.zeros((3, SHAPES + 1, len(LABELS)))  # the last shape stands for a line's end
        self.steps = np.zeros((len(LABELS), len(LABELS)))

    @staticmethod
    def _around(shapes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        before, after = np.r_[SHAPES, shapes[:-1]], np.r_[shapes[1:], SHAPES]
        before[starts], after[starts[1:] - 1] = SHAPES, SHAPES
        return shapes, before, after

    def _scores(self, around: tuple[np.ndarray, ...]) -> np.ndarray:
        return sum(w[a] for w, a in zip(self.weights, around))

    def fit(self, lines: list[tuple[np.ndarray, np.ndarray]], rounds: int = 60, rate: float = 0.3,
            decay: float = 1e-3) -> ShapeTagger:
        """Stochastic gradient ascent on the likelihood of labelled lines (shapes, labels)."""
        for step in range(rounds):
            for shapes, labels in lines:
                around = self._around(shapes, np.array([0]))
                score, n = self._scores(around), len(shapes)
                forward, backward = score.copy(), np.zeros_like(score)
                for i in range(1, n):
                    forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + self.steps, axis=0)
                for i in range(n - 2, -1, -1):
                    backward[i] = np.logaddexp.reduce(self.steps + score[i + 1] + backward[i + 1], axis=1)
                total = np.logaddexp.reduce(forward[-1])
                slope = -np.exp(forward + backward - total)
                slope[np.arange(n), labels] += 1
                moves = np.zeros_like(self.steps)
                for i in range(1, n):
                    moves -= np.exp(forward[i - 1][:, None] + self.steps + score[i] + backward[i] - total)
                    moves[labels[i - 1], labels[i]] += 1
                now = rate / (1 + step / 10)
                for weights, seen in zip(self.weights, around):
                    np.add.at(weights, seen, now * slope)
                self.steps += now * moves
            self.weights *= 1 - decay
        return self

    def decode(self, shapes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The likeliest labels of all words; ``starts`` are the first words of the lines."""
        if not len(shapes):
            return np.zeros(0, np.int64)
        score = self._scores(self._around(shapes, starts))
        length = np.diff(np.r_[starts, len(shapes)])
        order = np.argsort(-length, kind="stable")
        starts, length = starts[order], length[order]
        came = np.zeros(score.shape, np.int8)
        most = int(length[0])
        alive = np.searchsorted(-length, -np.arange(most), side="left")  # lines longer than i words
        for i in range(1, most):
            at = starts[:alive[i]] + i
            ways = score[at - 1][:, :, None] + self.steps
            came[at] = ways.argmax(1)
            score[at] += ways.max(1)
        labels = np.zeros(len(shapes), np.int64)
        labels[starts + length - 1] = score[starts + length - 1].argmax(1)
        for i in range(most - 1, 0, -1):
            at = starts[:alive[i]] + i
            labels[at - 1] = came[at, labels[at]]
        return labels


def _lines(text: bytes, word_start: np.ndarray) -> np.ndarray:
    """Numbers of the words that come first in their line."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A)
    return np.unique(np.searchsorted(word_start, np.r_[0, breaks])[:, None]).clip(max=max(len(word_start) - 1, 0))


def labelled_lines(examples: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Shapes and labels of the words of marked-up lines."""
    lines = []
    for line in filter(None, examples.splitlines()):
        text, spans = "", []
        for part in re.split(r"(\[(?:contact|secret)\|.*?\](?=[ .,]|$))", line):
            if mark := re.fullmatch(r"\[(contact|secret)\|(.*)\]", part):
                spans.append((len(text), len(text) + len(mark[2]), LABELS.index(mark[1])))
                part = mark[2]
            text += part
        start, _, shapes = word_shapes(text.encode())
        labels = np.zeros(len(start), np.int64)
        for low, high, label in spans:
            labels[(start >= low) & (start < high)] = label
        lines.append((shapes, labels))
    return lines


def model_spans(texts: list[str], tagger: ShapeTagger) -> list[list[Span]]:
    """Contacts and secrets of each text, without the signs around them."""
    found: list[list[Span]] = [[] for _ in texts]
    data = [t.encode() for t in texts]
    joined, first = b"\n".join(data), np.cumsum([0, *(len(d) + 1 for d in data)])
    start, end, shapes = word_shapes(joined)
    if not len(start):
        return found
    lines = _lines(joined, start)
    labels = tagger.decode(shapes, lines)
    line = np.zeros(len(start), np.int64)
    line[lines] = 1
    line = np.cumsum(line)
    cut = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (line[1:] != line[:-1])])
    for low, high in zip(cut, np.r_[cut[1:], len(start)]):
        if labels[low]:
            at = int(np.searchsorted(first, start[low], side="right")) - 1
            words = joined[start[low]:end[high - 1]].decode()
            begin = len(joined[first[at]:start[low]].decode()) + len(words) - len(words.lstrip("\"'<:;,"))
            words = words.strip("\"'<>:;,.!?#*&$%|")
            if words:
                found[at].append((LABELS[labels[low]], begin, begin + len(words)))
    return found


def _blocks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in lists of about ``BLOCK`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_personal_data(docs: DataFrame, examples: str = EXAMPLES, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id, base, added`` per row: arrays of ``kind, start, end`` in characters, end exclusive.

    ``base`` holds what the patterns find, by kind and start, and is never changed by the
    model. ``added`` holds what the model finds elsewhere. Null, empty and clean texts have
    empty arrays. Texts are read whole, however long. Repeated rows repeat their result, an
    empty table gives none, and other columns are not read.
    """
    tagger = ShapeTagger().fit(labelled_lines(examples))

    def found(texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        for text, added in zip(texts, model_spans(texts, tagger)):
            base = pattern_spans(text)
            yield base, [s for s in added if not any(s[1] < b[2] and b[1] < s[2] for b in base)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            at = 0
            for texts in _blocks(t.as_py() or "" for t in batch.column(1)):
                spans = [[[dict(zip(("kind", "start", "end"), s)) for s in part] for part in both]
                         for both in found(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([s[0] for s in spans], kind),
                     pa.array([s[1] for s in spans], kind)], ["doc_id", "base", "added"])
                at += len(texts)

    span = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(run, f"doc_id long, base {span}, added {span}")


def redactor(examples: str = EXAMPLES):
    """A column function that replaces every span in a text by its kind in angle brackets.

    Null texts stay null, clean texts stay as they are.
    """
    tagger = ShapeTagger().fit(labelled_lines(examples))

    def clean(text: str, added: list[Span]) -> str:
        out, done = [], 0
        for kind, start, end in sorted(pattern_spans(text) + added, key=lambda s: (s[1], -s[2])):
            if start >= done:
                out += [text[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join([*out, text[done:]])

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        out = []
        for block in _blocks(texts):
            added = model_spans([t or "" for t in block], tagger)
            out += [t if t is None else clean(t, a) for t, a in zip(block, added)]
        return pd.Series(out, dtype=object)

    return redacted
