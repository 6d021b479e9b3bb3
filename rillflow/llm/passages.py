"""Finding windows of texts that stand elsewhere too, without comparing all pairs of texts.

A text is a row of units (bytes or words), and a window is a fixed number of them. The unit
group with the lowest hash in a window is its anchor: equal windows have equal anchors. The
documents are dealt into groups. Each group asks the shards, which part the anchors' keys
between them, which of its anchors occur elsewhere, and the answer is a bit or so for each.
The stretches around these anchors then go to the task that handles the anchor. Groups,
shards and tasks grow in number with the corpus, and none of it passes through one place.
Copies are settled where they are read, so that a very common passage is sent once per group
of documents and not once per text.

A common line, each time in other surroundings, gives one anchor many stretches. Anchors
with more of them than one index should hold are crowded: their stretches are parted into
windows, the groups ask once more which of these are repeated, and each such window goes to
a task by the hash of all its units. So equal windows still meet, and no task gets all that
stands around one line.
"""

from __future__ import annotations

import pickle
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 20  # units of one text that are hashed at a time
LONGEST = 4096  # windows in a stretch
GROUP_BYTES = 8 << 20  # text of the documents that are handled together, on average
SHARD_BYTES = 64 << 20  # text whose anchors are counted together
KEY_BITS = 48  # of an anchor's key; the 16 bits below them tell its stretches apart
REPEATED, CROWDED = 1, 2
BUCKET_BYTES = 8 << 20  # text whose stretches a task compares at a time, on average
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
NONE = np.zeros(0, np.uint64)
LOW = np.uint64(64 - KEY_BITS)
Stretch = tuple[int, int, int, bytes]  # document, place of its first window, windows, content


class Index(Protocol):
    """Holds earlier stretches; tells which windows of new ones it has seen in time.
    A new one is begun when about ``capacity`` windows are in."""

    capacity: int

    def add(self, stretches: list[Stretch]) -> list[np.ndarray]:
        """For each stretch, in order, whether each of its windows is repeated; then keep them."""


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = left * MIX[0] + right
    return both ^ (both >> np.uint64(29))


def _key(hashes: np.ndarray) -> np.ndarray:
    key = hashes * MIX[1]
    return key ^ (key >> np.uint64(32))


def _grouped(units: np.ndarray, group: int) -> np.ndarray:
    """A hash of the ``group`` units from each place on."""
    hashes, done, part, step = None, 0, units, 1  # a part hashes ``step`` units, a power of two
    while True:
        if group & step:
            hashes = part if hashes is None else _mixed(hashes[:len(part) - done], part[done:])
            done += step
        if done == group:
            return hashes
        part, step = _mixed(part[:-step], part[step:]), 2 * step


def anchored(units: np.ndarray, window: int, group: int, merge: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each stretch with one anchor, and the anchor's key. ``units``
    are hashes, and ``group`` make an anchor. With ``merge``, neighbours with equal keys are
    one stretch, so that a text of one repeated pattern has few."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), NONE)]
    for at in range(0, max(len(units) - window + 1, 0), CHUNK):
        part = units[at:at + CHUNK + window - 1]
        count = len(part) - window + 1
        hashes = _grouped(part, group)
        place = np.uint64(2 * CHUNK - 1)
        low = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        width, step = window - group + 1, 1
        while 2 * step <= width:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        anchor = (np.minimum(low[:count], low[width - step:][:count]) & place).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        key = _key(hashes[anchor[first]])
        if merge:
            first = first[np.r_[True, key[1:] != key[:-1]]]
            end = np.r_[first[1:], count]
            long = np.flatnonzero(end - first > LONGEST)
            cuts = [np.arange(first[i], end[i], LONGEST)[1:] for i in long]
            first = np.sort(np.concatenate([first, *cuts]))
            key = _key(hashes[anchor[first]])
        found.append((first + at, np.r_[first[1:], count] - 1 + at, key))
    return tuple(map(np.concatenate, zip(*found)))


def _single_windows(units: np.ndarray, window: int, first: np.ndarray,
                    last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of all windows of the stretches."""
    size = last - first + 1
    places = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    keys = [NONE]
    for at in range(0, len(units), CHUNK):
        inside = places[(places >= at) & (places < at + CHUNK)] - at
        if len(inside):
            keys.append(_key(_grouped(units[at:at + CHUNK + window - 1], window)[inside]))
    return places, np.concatenate(keys)


class _Keys:
    """The different keys of a group of documents, in order, and what is known of them."""

    def __init__(self, keys: list[np.ndarray], tells: list[np.ndarray] | None = None):
        found = np.concatenate([NONE, *keys]) >> LOW << LOW
        if tells:
            found |= np.concatenate([NONE, *tells]) & np.uint64((1 << int(LOW)) - 1)
        found.sort()
        key = found >> LOW
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
        self.keys = key[first]
        self.known = (np.diff(np.r_[first, len(key)]) > 1).astype(np.uint8) * np.uint8(REPEATED)
        other = np.r_[True, found[1:] != found[:-1]][:len(key)].astype(np.int64)
        self.stretches = np.add.reduceat(other, first) if len(first) else other

    def questions(self, part: int, shards: int) -> pa.Table:
        """The keys by shard, without what is the same for all keys of the shard."""
        width = np.uint64((1 << KEY_BITS) // shards + 1)
        shard = self.keys // width
        rest = (self.keys - shard * width >> np.uint64(max(0, int(width).bit_length() - 32))).astype(np.uint32)
        cuts = np.flatnonzero(shard[1:] != shard[:-1]) + 1
        held = shard[np.r_[0, cuts]].astype(np.int64) if len(shard) else np.zeros(0, np.int64)
        stretches = np.minimum(self.stretches, 0xFFFF).astype(np.uint16)
        keys, counts = ([x.tobytes() for x in np.split(all_, cuts)][:len(held)] for all_ in (rest, stretches))
        return pa.table({"shard": held, "part": np.full(len(held), part), "keys": pa.array(keys, pa.binary()),
                         "stretches": pa.array(counts, pa.binary())})

    def learn(self, answers: pa.Table, asked: int) -> None:
        """Takes the shards' answers to the group's first or second questions."""
        rows = sorted((shard, data) for shard, turn, data in
                      zip(*(answers[c].to_pylist() for c in ("shard", "asked", "answers"))) if turn == asked)
        self.known |= np.frombuffer(b"".join(zstandard.decompress(data) for _, data in rows), np.uint8)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.known[np.searchsorted(self.keys, keys >> LOW)]


def _answers(questions: DataFrame, most: int, asked: int) -> DataFrame:
    """Which keys more than one group has, and which have more than ``most`` stretches."""

    def answer(rows: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint32) for k in rows["keys"].to_pylist()]
        joined = np.concatenate(keys)
        order = np.argsort(joined, kind="stable")
        stretches = np.frombuffer(b"".join(rows["stretches"].to_pylist()), np.uint16)[order].astype(np.int64)
        joined = joined[order]
        first = np.flatnonzero(np.r_[True, joined[1:] != joined[:-1]])
        groups = np.diff(np.r_[first, len(joined)])
        known = (groups > 1) * REPEATED + (np.add.reduceat(stretches, first) > most) * CROWDED
        out = np.empty(len(joined), np.uint8)
        out[order] = np.repeat(known, groups)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"part": rows["part"], "shard": rows["shard"], "asked": pa.array([asked] * len(keys), pa.int32()),
                         "answers": pa.array([zstandard.compress(x.tobytes()) for x in np.split(out, cuts)], pa.binary())})

    return questions.groupBy("shard").applyInArrow(answer, "part long, shard long, asked int, answers binary")


def _runs(repeated: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Units covered by repeated windows, as start and end."""
    edge = np.flatnonzero(np.diff(np.r_[False, repeated, False]))
    return [(int(a), int(b) + window - 1) for a, b in zip(edge[::2], edge[1::2])]


def _packed(rows: list[tuple[int, int, int, int, bytes]]) -> bytes:
    """Short anchor keys, documents, places, windows and contents, column by column. Keys that
    are equal by chance only bring stretches together that don't match."""
    *numbers, parts = zip(*rows)
    return zstandard.compress(pickle.dumps(([array("q", n) for n in numbers], parts)), 5)


def _unpacked(data: bytes) -> Iterator[tuple[int, int, int, int, bytes]]:
    numbers, parts = pickle.loads(zstandard.decompress(data))
    return zip(*numbers, parts)


def _texts(rows: pa.Table) -> list[tuple[int, bytes]]:
    """The documents of a group, by id."""
    return sorted((i, zstandard.decompress(t)) for i, t in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()))


def _flat(spans: list[tuple[int, int]] | list[list[int]]) -> bytes:
    return array("I", [x for span in spans for x in span]).tobytes()


def _settled(window: int, index: Callable[[], Index], within_document: bool):
    """The function that finds the repeated units of each document from all stretches of a bucket."""

    def repeated(rows: list[tuple]) -> Iterator[tuple[int, bytes]]:
        known, pool, size = index(), [], 0

        def indexed() -> Iterator[tuple[int, bytes]]:
            for (doc_id, place, _, _), seen in zip(pool, known.add(pool)):
                if seen.any():
                    yield doc_id, _flat([(place + a, place + b) for a, b in _runs(seen, window)])
            pool.clear()

        rows.sort(key=itemgetter(0, 1, 2))
        for key, same in groupby(rows, itemgetter(0)):
            first: dict[bytes, int] = {}
            others = []
            for _, doc_id, place, windows, part in same:
                if not windows:  # settled where it was read
                    yield doc_id, part
                elif part in first and (first[part] < doc_id or within_document):
                    yield doc_id, _flat([(place, place + windows + window - 1)])
                else:
                    first.setdefault(part, doc_id)
                    others.append((doc_id, place, windows, part))
            if len(first) > 1:  # else there is nothing but copies
                pool += others
                size += sum(s[2] for s in others)
            if size > known.capacity:
                yield from indexed()
                known, size = index(), 0  # the next anchor's windows are others
        yield from indexed()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = ((b, s) for batch in batches for b, s in zip(*(c.to_pylist() for c in batch.columns)))
        for _, same in groupby(packed, itemgetter(0)):
            rows = [row for _, s in same for row in _unpacked(s)]
            for spans in batched(repeated(rows), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array([s[0] for s in spans], pa.int64()),
                                                  pa.array([s[1] for s in spans], pa.binary())], ["doc_id", "spans"])

    return settle


def cut_repeated(docs: DataFrame, window: int, group: int, hashed: Callable[[bytes], np.ndarray],
                 content: Callable[[bytes], Callable[[int, int], bytes]], index: Callable[[], Index],
                 within_document: bool, cut: Callable[[bytes, np.ndarray], tuple], units: Callable[[bytes], int], schema: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``cut(text, gone)`` for every row, where ``gone`` tells for each unit of the
    text whether a window covers it that also starts earlier.

    Earlier means in a document with a smaller id, and ``within_document`` also at an earlier
    place of the same one. ``units`` counts a text's units, ``hashed`` gives them as hashes,
    ``content`` the bytes of a range of them, and ``index`` a new index for the stretches of
    one task. Rows without an id stay whole and count nowhere.
    """
    names, types = zip(*(column.split() for column in schema.split(", ")))
    kinds = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[t])
                       for n, t in zip(names, types)])
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    matters = F.col("doc_id").isNotNull() & (F.octet_length("text") >= window)  # a unit has a byte or more
    size = texts.where(matters).agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups, shards, buckets = (1 + size // each for each in (GROUP_BYTES, SHARD_BYTES, BUCKET_BYTES))
    most = index().capacity // (window - group + 1)  # stretches whose windows fill an index
    part = F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([zstandard.compress(t.as_buffer(), 3) for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["part"], batch["doc_id"], packed], ["part", "doc_id", "text"])

    def anchors(docs: list[tuple[int, bytes]]) -> tuple[list[tuple], _Keys]:
        found, tells = [], []
        for _, text in docs:
            units = hashed(text)
            found.append(anchored(units, window, group, merge=not within_document))
            total = np.r_[np.uint64(0), np.cumsum(units, dtype=np.uint64)]
            tells.append(total[found[-1][1] + window] - total[found[-1][0]])
        return found, _Keys([f[2] for f in found], tells)

    def windows(docs: list[tuple[int, bytes]], found: list[tuple], keys: _Keys) -> tuple[dict[int, tuple], _Keys]:
        """The windows of crowded anchors, by the document's place in the group."""
        single = {}
        for i, ((_, text), (first, last, key)) in enumerate(zip(docs, found)):
            crowded = keys.of(key) & CROWDED > 0
            if crowded.any():
                single[i] = _single_windows(hashed(text), window, first[crowded], last[crowded])
        return single, _Keys([key for _, key in single.values()])

    def ask(rows: pa.Table) -> pa.Table:
        return anchors(_texts(rows))[1].questions(rows["part"][0].as_py(), shards)

    def ask_again(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known = map(zstandard.decompress, answers["answers"].to_pylist())
        if not any((np.frombuffer(k, np.uint8) & CROWDED).any() for k in known):
            return _Keys([]).questions(0, shards)
        docs = _texts(rows)
        found, keys = anchors(docs)
        keys.learn(answers, 1)
        return windows(docs, found, keys)[1].questions(rows["part"][0].as_py(), shards)

    def stretches(rows: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _texts(rows)
        places, keys = anchors(docs)
        keys.learn(answers, 1)
        single, single_keys = windows(docs, places, keys)
        single_keys.learn(answers, 2)
        first_in: dict[bytes, tuple] = {}
        found: dict[int, list[tuple]] = defaultdict(list)
        for i, ((doc_id, text), (first, last, key)) in enumerate(zip(docs, places)):
            sent = keys.of(key) == REPEATED
            first, last, key = first[sent], last[sent], key[sent]
            if i in single:
                place, single_key = single[i]
                sent = single_keys.of(single_key) & REPEATED > 0
                first, last, key = np.r_[first, place[sent]], np.r_[last, place[sent]], np.r_[key, single_key[sent]]
                order = np.argsort(first)
                first, last, key = first[order], last[order], key[order]
            if not len(first):
                continue
            part_of, settled = content(text), []
            for a, b, k in zip(first.tolist(), last.tolist(), key.tolist()):
                part = part_of(a, b + window)
                before = first_in.get(part)
                if before and (before[1] < doc_id or within_document):
                    if settled and settled[-1][1] >= a:
                        settled[-1][1] = b + window
                    else:
                        settled.append([a, b + window])
                else:
                    row = k // buckets & 0xFFFFFFFF, doc_id, a, b - a + 1, before[4] if before else part
                    found[k % buckets].append(row)
                    first_in.setdefault(part, row)
            if settled:
                found[doc_id % buckets].append((0, doc_id, 0, 0, _flat(settled)))
        return pa.table({"bucket": pa.array(found, pa.int64()),
                         "stretches": pa.array(map(_packed, found.values()), pa.binary())})

    def finish(rows: pa.Table, spans: pa.Table) -> pa.Table:
        gone = defaultdict(list)
        for doc_id, found in zip(spans["doc_id"].to_pylist(), spans["spans"].to_pylist()):
            gone[doc_id].append(found)
        out = [(i, *cut(text, covered(gone.get(i), units(text)))) for i, text in _texts(rows)]
        return pa.Table.from_pylist([dict(zip(names, row)) for row in out], kinds)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                out.append((doc_id, *cut(text.encode(), np.zeros(units(text.encode()), bool))))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], kinds)

    question = "shard long, part long, keys binary, stretches binary"
    packed = (texts.where(matters).select(part, "doc_id", "text")
              .mapInArrow(compress, "part long, doc_id long, text binary").groupBy("part"))
    first = _answers(packed.applyInArrow(ask, question), most, 1)
    second = _answers(packed.cogroup(first.groupBy("part")).applyInArrow(ask_again, question), most, 2)
    spans = (packed.cogroup(first.union(second).groupBy("part"))
             .applyInArrow(stretches, "bucket long, stretches binary")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_settled(window, index, within_document), "doc_id long, spans binary")
             .select(part, "doc_id", "spans"))
    return (packed.cogroup(spans.groupBy("part")).applyInArrow(finish, schema)
            .union(texts.where(~matters).mapInArrow(whole, schema)))


def covered(spans: list[bytes] | None, size: int) -> np.ndarray:
    """Whether each of ``size`` units lies in one of the spans."""
    span = np.frombuffer(b"".join(spans or ()), np.uint32).reshape(-1, 2)
    edge = np.bincount(span[:, 0], minlength=size + 1) - np.bincount(span[:, 1], minlength=size + 1)
    return np.cumsum(edge)[:size] > 0
