"""Toxicity scores from two class-conditional Kneser-Ney models of word pairs.

One model is counted over toxic documents, one over ordinary ones. The higher order counts how
often a word follows another one. What is discounted there goes to the lower order, in which a
word counts as often as it follows a different word. What is discounted in turn goes to counts
that both classes share, through which rare and unseen words are smoothed. A text is as toxic as
the difference of its log-likelihoods, normalised by length, over the whole text and over its
most toxic spans. A logistic regression turns these figures, taken in both orders, into a score
from 0 to 1.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.session import materialize

FIT_ROWS = 40_000  # a fifth of so many labelled documents fits the regression, at most (in expectation)
DISCOUNT = 2.0  # taken off every count; what follows no more words than this has the shared counts only
BUCKET_LABELS = 2000  # labels that a task looks up at a time, on average
PAIRS_AT_ONCE = 4_000_000  # words whose pairs a task combines before it sends them
MIX = np.uint64(0x9E3779B97F4A7C15)
WORD_PARTS = 8  # places, at most, in which the word pairs of one word are counted
SHARD_PAIRS = 50_000  # word pairs in a shard of their table, on average
WORDS_AT_ONCE = 200_000  # words that are looked up together when texts are scored
SPANS = (1, 3, 8)  # words in the spans that are compared beside the whole text
#: Lower-cases A-Z and makes every other ASCII sign but digits a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word) or 1
        return value


def split_words(text: str | bytes | None) -> list[bytes]:
    return (text.encode() if isinstance(text, str) else text or b"").translate(WORD_BYTES).split()


def words(text: str | bytes | None, hashes: WordHashes) -> np.ndarray:
    found = split_words(text)
    return np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))


def _compressed(value: object) -> bytes:
    return zstandard.compress(pickle.dumps(value), 3)


def _opened(value: pa.Scalar) -> tuple:
    return pickle.loads(zstandard.decompress(value.as_buffer()))


def _parted(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places of its rows."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    return ((int(bucket[part[0]]), part) for part in np.split(order, cuts) if len(part))


def _mixed(values: np.ndarray, buckets: int) -> np.ndarray:
    return (values * MIX >> np.uint64(20)) % np.uint64(buckets)


def _filter_places(ids: np.ndarray, size: int) -> np.ndarray:
    """Two places for each id, which other ids seldom share both."""
    ids = ids.view(np.uint64)
    return np.stack([_mixed(ids, size), _mixed(ids * MIX, size)])


def id_filter(labelled: DataFrame, size: int) -> np.ndarray:
    """Bits, ``size`` of them, at two hashes of all labelled ids."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _filter_places(batch.column(0).to_numpy(), size).ravel()
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(5)).astype(np.int64)),
                                              pa.array((np.uint64(1) << (at & np.uint64(31))).astype(np.int64))], ["at", "bits"])

    found = (labelled.select(F.col("doc_id").cast("long")).mapInArrow(places, "at long, bits long")
             .groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas())
    bits = np.zeros(size // 32 + 1, np.uint32)
    bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits


def labelled_texts(texts: DataFrame, labelled: DataFrame, buckets: int) -> DataFrame:
    """``bucket, kind, rows``: the texts and the labels of the same ids in the same bucket, packed
    and compressed, with the labels (kind 0) first. Of the texts only the words travel, and most texts
    without a label stay where they are."""
    size = 16 * BUCKET_LABELS * buckets
    known = id_filter(labelled, size)

    def packed(kind: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if kind:
                    at = _filter_places(batch.column(0).to_numpy(), size)
                    batch = batch.filter(pa.array((known[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32) & 1 == 1).all(axis=0)))
                if not batch.num_rows:
                    continue
                ids = batch.column(0).to_numpy()
                column = [b" ".join(split_words(t.as_buffer().to_pybytes())) for t in batch.column(1)] if kind else batch.column(1).to_pylist()
                rows = [(bucket, _compressed((ids[part], [column[i] for i in part])))
                        for bucket, part in _parted(_mixed(ids.view(np.uint64), buckets))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([kind] * len(rows), pa.int32()),
                     pa.array([r[1] for r in rows], pa.binary())], ["bucket", "kind", "rows"])

        return run

    schema = "bucket long, kind int, rows binary"
    return (texts.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(packed(1), schema)
            .unionByName(labelled.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
                         .mapInArrow(packed(0), schema))
            .repartition("bucket").sortWithinPartitions("bucket", "kind"))


def word_pairs(texts: DataFrame, labelled: DataFrame, buckets: int) -> DataFrame:
    """What the models count, as ``word, before, toxic, ordinary, toxic_times, ordinary_times``.

    Rows without ``before`` say after how many different words each word stands, by class, and how
    often it stands at all. The first word of a text follows none, which counts as one more word.
    The other rows say how often ``word`` follows ``before``, less the discount, if anything is left.

    A task sends each of its word pairs once, in blocks by the hash of the word and a few bits of the
    word before. So a very common word is counted in several tasks, but no word in more of them as the
    corpus grows, and what is sent grows no faster than the texts. Of the word before, 32 bits are enough."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, found, size = WordHashes(), ([], []), 0
        bucket = labels = None

        def blocks() -> Iterator[pa.RecordBatch]:
            for kind, texts in enumerate(found):
                joined = np.concatenate([np.zeros(1, np.uint64), *texts])
                word, before = joined[1:], joined[:-1].astype(np.uint32)
                word, before, times = _distinct(word[word != 0], before[word != 0])
                rows = [(part, _compressed((word[at], before[at], times[at])))
                        for part, at in _parted(_mixed(word ^ before % WORD_PARTS, buckets))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([kind] * len(rows), pa.int32()),
                     pa.array([r[1] for r in rows], pa.binary())], ["bucket", "kind", "rows"])
                texts.clear()

        for batch in batches:
            for now, kind, rows in zip(*batch.columns):
                ids, column = _opened(rows)
                if now != bucket:
                    bucket, labels = now, {}
                if not kind.as_py():
                    labels.update(zip(ids.tolist(), column))
                    continue
                for doc_id, text in zip(ids.tolist(), column):
                    if (toxic := labels.get(doc_id)) is not None:
                        found[toxic].append(np.r_[np.uint64(0), words(text, hashes)])
                        size += len(found[toxic][-1])
                if size > PAIRS_AT_ONCE:
                    yield from blocks()
                    size = 0
        yield from blocks()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for _, same in groupby(rows, lambda row: row[0].as_py()):
            blocks = [(word, before, np.outer(times, (toxic.as_py(), 1 - toxic.as_py())))
                      for _, toxic, block in same for word, before, times in [_opened(block)]]
            word, before, times = _distinct(*map(np.concatenate, zip(*blocks)))
            if not len(word):
                continue
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            more = np.maximum(times - int(DISCOUNT), 0)
            left = np.flatnonzero(more.any(axis=1) & (before != 0))
            counts = np.r_[np.add.reduceat(times > 0, first, dtype=np.int64), more[left]]
            said = np.r_[np.add.reduceat(times, first), np.zeros((len(left), 2), np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[word[first], word[left]].view(np.int64)),
                 pa.array(np.r_[np.zeros(len(first), np.int64), before[left]], mask=np.arange(len(counts)) < len(first)),
                 *map(pa.array, (*counts.T, *said.T))],
                ["word", "before", "toxic", "ordinary", "toxic_times", "ordinary_times"])

    sums = ("toxic", "ordinary", "toxic_times", "ordinary_times")
    return (labelled_texts(texts, labelled, buckets).mapInArrow(pairs, "bucket long, kind int, rows binary")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(counted, "word long, before long, " + ", ".join(f"{c} long" for c in sums))
            .groupBy("word", "before").agg(*(F.sum(c).alias(c) for c in sums)))


def _distinct(word: np.ndarray, before: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair once, sorted, and how often it stands."""
    order = np.lexsort((before, word))
    word, before = word[order], before[order]
    first = np.ones(len(word), bool)
    first[1:] = (word[1:] != word[:-1]) | (before[1:] != before[:-1])
    first = np.flatnonzero(first)
    if times is None:
        times = np.diff(np.r_[first, len(word)])
    elif len(first):
        times = np.add.reduceat(times[order], first)
    return word[first], before[first], times


def word_likelihoods(counts: DataFrame) -> tuple[DataFrame, float] | None:
    """``counts`` with ``toxic_p`` and ``ordinary_p``, how likely each word is by the lower order, and the
    log of their ratio for words without a discounted count. None if a class has no words."""
    classes = ("toxic", "ordinary")
    total = counts.agg(F.count(F.lit(1)).alias("kinds"), *(F.sum(c).alias(c) for c in classes),
                       *(F.sum(F.least(c, F.lit(DISCOUNT))).alias(f"{c}_held") for c in classes)).first()
    if not total.toxic or not total.ordinary:
        return None
    shared = (F.col("toxic") + F.col("ordinary") + 1) / float(total.toxic + total.ordinary + total.kinds)
    likely = {f"{c}_p": (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + total[f"{c}_held"] * shared) / float(total[c])
              for c in classes}
    rest = np.log(total.toxic_held / total.toxic) - np.log(total.ordinary_held / total.ordinary)
    return counts.withColumns(likely), float(rest)


def _sorted_arrays(found: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = found.iloc[:, 0].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found.iloc[:, 1].to_numpy(np.float32)[order]


def log_ratios(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Sorted hashes of words, the log of how much likelier each is under the toxic model's lower
    order, and this log for all other words.

    Where no discounted count is left in either class, both models give a word its shared count
    times the weight of what was taken off. The shared count cancels out, so that these words,
    unseen ones included, have one ratio and needn't be listed."""
    if (likely := word_likelihoods(counts)) is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32), 0.0
    listed = likely[0].where((F.col("toxic") > DISCOUNT) | (F.col("ordinary") > DISCOUNT))
    return *_sorted_arrays(listed.select("word", F.log(F.col("toxic_p") / F.col("ordinary_p")).cast("float")).toPandas()), likely[1]


def pair_ratios(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, PairTable]:
    """What the higher order adds to the log ratio of a word: sorted hashes of words before and what
    each adds to any word after it, and a table of what certain pairs add to that.

    After a word, each model leaves the lower order the share that was discounted there."""
    likely = word_likelihoods(counts.where("before is null"))
    if likely is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32), PairTable.of(None, 0)
    pairs = counts.where("before is not null").select("word", "before", "toxic", "ordinary")
    said = (likely[0].groupBy(F.col("word").bitwiseAND(F.lit(0xFFFFFFFF)).alias("before"))
            .agg(F.sum("toxic_times").alias("toxic_times"), F.sum("ordinary_times").alias("ordinary_times")))
    held = {f"{c}_held": F.when(F.col(f"{c}_times") > 0, 1 - F.col(c) / F.col(f"{c}_times")).otherwise(1.0)
            for c in ("toxic", "ordinary")}
    before = materialize(pairs.groupBy("before").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
                         .join(said, "before").withColumns(held).drop("toxic", "ordinary"), "words-before")

    def raised(c: str) -> Column:
        """How much likelier a pair is than by the lower order's share alone."""
        return F.when(F.col(c) > 0, 1 + F.col(c) / (F.col(f"{c}_times") * F.col(f"{c}_held") * F.col(f"{c}_p"))).otherwise(1.0)

    added = (pairs.join(likely[0].select("word", "toxic_p", "ordinary_p"), "word").join(before, "before")
             .select("word", "before", F.log(raised("toxic") / raised("ordinary")).alias("ratio")))
    after = before.select("before", F.log(F.col("toxic_held") / F.col("ordinary_held")).cast("float")).toPandas()
    return *_sorted_arrays(after), PairTable.of(added, pairs.count())


class PairTable(NamedTuple):
    """Ratios of word pairs in four bytes each, whatever the length of their hashes.

    A pair has three slots in its shard, which combine by exclusive or to 17 bits that tell it from
    other pairs and to 7 bits for its ratio in steps of a quarter. One in 131,072 pairs that aren't
    in the table gets a ratio by chance."""
    high: np.ndarray  # 16 bits of every slot
    low: np.ndarray  # the other 8
    seeds: np.ndarray  # one per shard
    third: int  # slots in a third of a shard

    @staticmethod
    def of(pairs: DataFrame | None, size: int) -> PairTable:
        """A table of ``pairs(word, before, ratio)``, at most ``size`` of them. Each task builds shards."""
        if not size:
            return PairTable(np.zeros(0, np.uint16), np.zeros(0, np.uint8), np.zeros(0, np.uint64), 0)
        shards = 1 + size // SHARD_PAIRS
        third = int(0.44 * (size / shards + 6 * (size / shards) ** 0.5)) + 16

        def built(rows: pd.DataFrame) -> pd.DataFrame:
            key = rows.word.to_numpy(np.int64).view(np.uint64), rows.before.to_numpy(np.int64).view(np.uint64)
            seed, slots = _solved(*key, rows.step.to_numpy(np.uint32), third)
            return pd.DataFrame({"shard": rows.shard[:1], "seed": [seed], "high": [(slots >> 8).astype(np.uint16).tobytes()],
                                 "low": [slots.astype(np.uint8).tobytes()]})

        step = F.greatest(F.lit(-64), F.least(F.lit(63), F.round(F.col("ratio") * 4))).cast("int") + 64
        shard = F.pmod(F.col("word").bitwiseXOR(F.col("before")), F.lit(shards))
        found = (pairs.select("word", "before", step.alias("step"), shard.alias("shard")).where("step <> 64")
                 .groupBy("shard").applyInPandas(built, "shard long, seed long, high binary, low binary").toPandas())
        high, low = (np.zeros((shards, 3 * third), kind) for kind in (np.uint16, np.uint8))
        seeds = np.zeros(shards, np.uint64)
        for shard, seed, *slots in found.itertuples(index=False):
            seeds[shard], high[shard], low[shard] = seed, np.frombuffer(slots[0], np.uint16), np.frombuffer(slots[1], np.uint8)
        return PairTable(high.ravel(), low.ravel(), seeds, third)

    def ratios(self, word: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The ratio of each pair, 0 for pairs that aren't in the table."""
        found = np.zeros(len(word))
        if not len(self.high):
            return found
        shard = (word ^ before).view(np.int64) % len(self.seeds)
        places, mark = _places(word, before, self.seeds[shard], self.third)
        places = [place + shard * (3 * self.third) for place in places]
        same = np.flatnonzero(self.high[places[0]] ^ self.high[places[1]] ^ self.high[places[2]] == mark >> 8)
        first, second, third = (self.low[place[same]] for place in places)
        value = first ^ second ^ third ^ mark[same].astype(np.uint8)
        listed = value < 128
        found[same[listed]] = (value[listed].astype(np.int64) - 64) / 4
        return found


def _places(word: np.ndarray, before: np.ndarray, seed: np.ndarray | np.uint64, third: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The three slots of each pair, one in each third, and the bits that tell it from others."""
    mixed = (word ^ (before + seed) * MIX) * MIX
    mixed = (mixed ^ mixed >> np.uint64(32)) * MIX
    mixed ^= mixed >> np.uint64(29)
    part = np.uint64(0x1FFFFF)
    places = [((mixed >> np.uint64(21 * i) & part) * np.uint64(third) >> np.uint64(21)).astype(np.int64) + i * third for i in range(3)]
    return places, (mixed * MIX >> np.uint64(47) << np.uint64(7)).astype(np.uint32)


def _solved(word: np.ndarray, before: np.ndarray, values: np.ndarray, third: int) -> tuple[int, np.ndarray]:
    """A seed, and slots that combine to the value of every pair.

    A pair that has a slot for itself can be settled last, whatever the others hold. Without it,
    other pairs get slots for themselves, until none is left."""
    for seed in range(1, 1000):
        places, mark = _places(word, before, np.uint64(seed), third)
        places, left, order = np.stack(places), np.arange(len(word)), []
        while len(left):
            users = np.bincount(places[:, left].ravel(), minlength=3 * third)
            alone = users[places[:, left]] == 1
            free = alone.any(axis=0)
            if not free.any():
                break
            order.append((left[free], places[alone.argmax(axis=0)[free], left[free]]))
            left = left[~free]
        if not len(left):
            slots = np.zeros(3 * third, np.uint32)
            for pair, own in reversed(order):
                slots[own] = values[pair] ^ mark[pair] ^ np.bitwise_xor.reduce(slots[places[:, pair]], axis=0)
            return seed, slots
    raise ValueError("word pairs with equal hashes")


class Models(NamedTuple):
    """Log ratios of both orders: of words, of any word after a certain one, and of pairs."""
    words: tuple[np.ndarray, np.ndarray, float]
    before: tuple[np.ndarray, np.ndarray]
    pairs: PairTable


def _looked_up(found: np.ndarray, keys: np.ndarray, ratios: np.ndarray, rest: float = 0.0) -> np.ndarray:
    if not len(keys):
        return np.full(len(found), rest)
    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
    return np.where(keys[at] == found, ratios[at], rest)


def figures(texts: Iterable[str | bytes | None], models: Models, hashes: WordHashes) -> np.ndarray:
    """A row for each text: the length-normalised log-likelihood difference of the whole text and of
    its most toxic spans, by the lower order and by the higher one."""
    rows, waiting, size = [], [], 0

    def measured() -> Iterator[np.ndarray]:
        found = np.concatenate([np.zeros(1, np.uint64), *waiting])
        word, before = found[1:], found[:-1] & np.uint64(0xFFFFFFFF)
        lower = _looked_up(word, *models.words)
        higher = lower + _looked_up(before, *models.before) + models.pairs.ratios(word, before)
        end = 0
        for text in waiting:
            start, end = end, end + len(text)
            if not len(text):
                yield np.zeros(2 * (1 + len(SPANS)))
                continue
            higher[start] = lower[start]  # The first word follows none.
            sums = np.zeros((2, len(text) + 1))
            np.cumsum((lower[start:end], higher[start:end]), axis=1, out=sums[:, 1:])
            spans = [min(n, len(text)) for n in SPANS]
            yield np.concatenate([sums[:, -1] / len(text), *((sums[:, n:] - sums[:, :-n]).max(axis=1) / n for n in spans)])

    for text in texts:
        waiting.append(words(text, hashes))
        size += len(waiting[-1])
        if size > WORDS_AT_ONCE:
            rows.extend(measured())
            waiting, size = [], 0
    rows.extend(measured())
    return np.array(rows).reshape(-1, 2 * (1 + len(SPANS)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights, the last one for the constant, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    weights, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty @ weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


def toxicity_scorer(docs: DataFrame, labels: DataFrame, held_out: Column | None = None,
                    id_col: str = "doc_id", text_col: str = "text",
                    fit_rows: int = FIT_ROWS) -> Callable[[str], Column]:
    """A column function that scores texts from 0 to 1; a higher score makes toxicity likelier.

    ``labels(doc_id, toxic)`` marks some documents with 0 or 1. Those for which ``held_out``
    (over ``doc_id``) holds are never learnt from. Of the others a fifth, but no more than about
    a fifth of ``fit_rows``, fits the regression, chosen by a hash of the id. The language
    models are counted on all the rest, so that they grow with the corpus. Rows without id, or with another label, are not learnt from. Without labels
    of both kinds every text gets the share of toxic labels, or 0. Null, empty and wordless
    texts are scored as texts without evidence. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    if held_out is not None:
        known = known.where(~held_out)
    every = max(known.count(), 1)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    regression = (F.pmod(F.hash("doc_id"), F.lit(5)) == 0) & (drawn < fit_rows / every)
    labelled = known.dropDuplicates(["doc_id"])
    counts = materialize(word_pairs(texts, labelled.where(~regression), 1 + every // BUCKET_LABELS), "word-pairs")
    *before, pairs = pair_ratios(counts)
    models = Models(log_ratios(counts.where("before is null")), tuple(before), pairs)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"toxic": batch.toxic, "x": figures(batch.text, models, hashes).tolist()})

    # At most about a fifth of fit_rows ids and labels, whatever the size of the corpus.
    sample = (texts.join(F.broadcast(labelled.where(regression)), "doc_id").select("text", "toxic")
              .mapInPandas(measured, "toxic int, x array<double>").toPandas())
    if sample.toxic.nunique() == 2:
        weights = fit_logistic(np.stack(sample.x), sample.toxic.to_numpy(float))
    else:
        share = known.agg(F.avg("toxic")).first()[0] or 0.0
        weights = np.r_[np.zeros(2 * (1 + len(SPANS))), np.log(max(share, 1e-9) / max(1 - share, 1e-9))]

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for batch in batches:
            z = figures(batch, models, hashes) @ weights[:-1] + weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -500, 500))))

    return score
