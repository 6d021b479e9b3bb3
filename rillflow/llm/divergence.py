"""How the sources of a language differ in the words that they use, in exact arithmetic.

A source's terms are kept as bitmaps, one for each number of times that a term occurs there.
For two sources, the bits that a bitmap of each has in common count the terms with these two
numbers, and such terms all add the same to the difference. Terms that a source lacks need
no bitmap: their number is what is left. Terms of similar frequency share a 64-bit word, so
that few words are needed for each number and most are empty and left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import materialize

SCALE = 1_000_000_000
PIECE = 4 << 20  # bytes of one text that are split at a time
MOST_TERMS = 500_000  # terms of all groups that a task counts before it passes them on
TERMS_AT_ONCE = 16_384  # terms of a language whose bitmaps are compared together
CELLS_AT_ONCE = 2_000_000
#: Lower-cases A-Z and makes every other ASCII sign a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a piece at a time."""
    text, at = text.translate(TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE) if at + PIECE < len(text) else -1
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, term, n, docs``: how often each term occurs in the documents of a group,
    and in how many. Every task adds up its own rows; each group has a row for the empty term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often: dict[tuple, Counter] = defaultdict(Counter)
        within: dict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in often.items():
                terms, docs = [b"", *found], within[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *found.values()], pa.int64()),
                     pa.array([0, *map(docs.__getitem__, found)], pa.int64())], ["lang", "source", "term", "n", "docs"])
            often.clear()
            within.clear()

        size = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                group, distinct = (lang.as_py(), source.as_py()), set()
                found = often[group]
                size -= len(found)
                for terms in _pieces(text.as_buffer().to_pybytes()):
                    found.update(terms)
                    distinct.update(terms)
                within[group].update(distinct)
                size += len(found)
                if size > MOST_TERMS:
                    yield from counted()
                    size = 0
        yield from counted()

    plain = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
             for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    counts = docs.select(*plain).mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return (counts.repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _probability(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus 1."""
    wide = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", wide, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _bitmaps(group: np.ndarray, term: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """``word, group, count, bits`` of all words that are not empty, in this order."""
    order = np.lexsort((count, group, term >> 6))
    group, term, count = group[order], term[order], count[order]
    word = term >> 6
    first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (group[1:] != group[:-1]) | (count[1:] != count[:-1])])
    bits = np.bitwise_or.reduceat(np.uint64(1) << (term & 63).astype(np.uint64), first)
    return word[first], group[first], count[first], bits


def pair_differences(group: np.ndarray, term: np.ndarray, count: np.ndarray, terms: int, total: np.ndarray,
                     vocabulary: int) -> np.ndarray:
    """Summed difference of every two groups over ``terms`` terms, numbered from 0.

    ``group, term, count`` are the occurrences and ``total`` the occurrences of all terms of the
    ``vocabulary`` in each group.
    """
    base = [max(int(t) + 2 * vocabulary, 1) for t in total]
    none = np.array([1 + 2 * SCALE // b for b in base], np.int64)  # of a term that doesn't occur
    out = terms * _difference(none[:, None], none[None, :])
    if not len(group):
        return out
    word, group, count, bits = _bitmaps(group, term, count)
    share = np.array([1 + SCALE * (n + 2) // base[g] for g, n in zip(group.tolist(), count.tolist())], np.int64)

    # Terms of one group against none in the other; common ones are set right below.
    step = max(1, CELLS_AT_ONCE // len(total))
    size = np.bitwise_count(bits).astype(np.int64)
    for at in range(0, len(word), step):
        part = slice(at, at + step)
        alone = size[part, None] * (_difference(share[part, None], none) - _difference(none[group[part], None], none))
        one_sided = np.zeros_like(out)
        np.add.at(one_sided, group[part], alone)
        out += one_sided + one_sided.T

    # Every bitmap word against the same word of later groups: common bits by AND and popcount.
    own = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (group[1:] != group[:-1])])
    after = np.repeat(np.r_[own[1:], len(word)], np.diff(np.r_[own, len(word)]))
    others = np.searchsorted(word, word, "right") - after
    ends = np.cumsum(others)
    at = 0
    while at < len(word):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CELLS_AT_ONCE, "right")))
        n = others[at:stop]
        left = np.repeat(np.arange(at, stop), n)
        right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(after[at:stop], n)
        common = np.bitwise_count(bits[left] & bits[right]).astype(np.int64)
        shared = common > 0
        left, right, common = left[shared], right[shared], common[shared]
        p, q, p0, q0 = share[left], share[right], none[group[left]], none[group[right]]
        value = common * (_difference(p, q) - _difference(p, q0) - _difference(p0, q) + _difference(p0, q0))
        np.add.at(out, (group[left], group[right]), value)
        np.add.at(out, (group[right], group[left]), value)
        at = stop
    return out


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks the other sources of the language by how much their use of terms
    differs, part ``term`` the ``top_terms`` terms that the source uses more than its language
    does. Terms are runs of letters and of signs outside ASCII, A-Z lower-cased, that stand in
    at least ``least_docs`` documents of the language. With p and q as smoothed shares in
    billionths, a term's difference is (p - q)² / (p + q), rounded down.

    Null texts, languages and sources count as empty strings. Sources without terms, and
    languages where no term is frequent enough, are compared too. Repeated rows count as often
    as they are given, texts of any length are read whole, an empty table gives no rows, and
    other columns are not read. The result grows with the square of a language's sources, so
    their names and totals, and nothing else, are held by every task.
    """
    docs_of_term = Window.partitionBy("lang", "term")
    kept = materialize(
        term_counts(docs, text_col, lang_col, source_col)
        .withColumn("docs", F.sum("docs").over(docs_of_term))
        .where((F.col("docs") >= least_docs) | (F.col("term") == ""))
        .groupBy("lang", "term").agg(F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("found")),
        "terms")
    langs = kept.groupBy("lang").agg(F.sum("total").alias("lang_total"),
                                     F.count(F.when(F.col("term") != "", 1)).alias("vocabulary"))
    single = kept.select("lang", "term", "total", F.explode("found").alias("f")).select(
        "lang", "term", "total", "f.source", "f.n")
    groups = materialize(single.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
                         .join(langs, "lang"), "sources")
    known: dict[str, list] = defaultdict(list)
    vocabulary: dict[str, int] = {}
    for g in groups.orderBy("lang", "source").toLocalIterator():
        known[g.lang].append((g.source, g.source_total))
        vocabulary[g.lang] = g.vocabulary
    known = dict(known)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list] = defaultdict(list)
        place = {lang: {source: i for i, (source, _) in enumerate(sources)} for lang, sources in known.items()}

        def result(lang: str) -> pa.RecordBatch:
            rows = sorted(waiting.pop(lang), key=lambda r: r[0])
            sources, at = known[lang], place[lang]
            found = [(at[f["source"]], i, f["n"]) for i, (_, parts) in enumerate(rows) for f in parts]
            group, term, count = np.array(found, np.int64).reshape(-1, 3).T
            value = pair_differences(group, term, count, len(rows), np.array([t for _, t in sources]), vocabulary[lang])
            left, right = np.nonzero(~np.eye(len(sources), dtype=bool))
            names = pa.array([s for s, _ in sources], pa.string())
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(left), pa.string()), names.take(pa.array(left)), names.take(pa.array(right)),
                 pa.array(value[left, right])], ["lang", "source", "item", "value"])

        for batch in batches:
            for lang, term, total, found in zip(*(c.to_pylist() for c in batch.columns)):
                rows = waiting[lang]
                if term:
                    rows.append((total, found))
                if len(rows) >= TERMS_AT_ONCE:
                    yield result(lang)
        for lang in list(waiting):
            yield result(lang)

    pairs = (kept.select("lang", "term", "total", "found")
             .mapInArrow(compared, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    vocab, count = F.col("vocabulary"), F.col("n")
    p, q = _probability(count, F.col("source_total"), vocab), _probability(F.col("total"), F.col("lang_total"), vocab)
    terms = (single.where((F.col("term") != "") & (count > 0)).join(groups, ["lang", "source"])
             .select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
             .withColumn("value", F.expr("(p - q) * (p - q) div (p + q)")))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(ranked)).select(columns)
            .unionByName(terms.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(ranked))
                         .where(F.col("rank") <= top_terms).select(columns)))
