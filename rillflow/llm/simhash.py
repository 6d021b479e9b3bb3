"""Near-duplicate documents by SimHash fingerprints and the generalised pigeonhole principle.

The 64 fingerprint bits are grouped into parts, correlated bits together. Each part gets
its own distance threshold, chosen by dynamic programming on the number of candidates that
the data would give; the thresholds add up to ``max_bits - parts + 1``, so two fingerprints
within ``max_bits`` agree within the threshold of at least one part. Fingerprints are probed
part by part and every candidate is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.components import connected_components
from rillflow.session import materialize

BITS = 64
BLOCK = 1 << 16  # shingles hashed at a time
SAMPLED_BITS = 12  # bits of each part whose joint distribution is counted


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of a text, lower-cased in A-Z; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, last, BLOCK):
        part = words[start:min(start + BLOCK, last) + shingle - 1]
        shingles = (map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False))
                    if len(words) >= shingle else [b" ".join(words)])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, fp`` (the 64 bits as a signed long) for every row; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle, seed)
                      for t in batch.column(1)]
            fp = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fp)], ["doc_id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text")).mapInArrow(run, "doc_id long, fp long")


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _counted(fps: DataFrame, cells_of, size: int) -> np.ndarray:
    """Sum over all fingerprints of the ``size`` counters that ``cells_of`` makes of a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += cells_of(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    sums = fps.select("fp").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n"))
    out = np.zeros(size)
    for cell, n in sums.collect():
        out[cell] = n
    return out


def group_bits(together: np.ndarray, n: float, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups, each grown by its most correlated free bit."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < (len(free) + len(group)) // left:
            group.append(free.pop(int(np.argmax(related[np.ix_(group, free)].sum(0)))))
        groups.append(group)
    return groups


def candidate_pairs(counts: np.ndarray, other_bits: np.ndarray, most: int) -> np.ndarray:
    """Estimated pairs within 0..most bits of a part: exact on the sampled bits whose joint
    ``counts`` are given, the ``other_bits`` (their shares of ones) taken as independent."""
    values, width = np.arange(len(counts)), int(np.log2(len(counts)))
    near = np.zeros(most + 1)
    for e in range(min(most, width) + 1):
        for flips in combinations(range(width), e):
            near[e] += counts @ counts[values ^ sum(1 << b for b in flips)]
    for share in other_bits:
        differs = 2 * share * (1 - share)
        near = near * (1 - differs) + np.r_[0, near[:-1]] * differs
    return np.cumsum(near) / 2


def allocate(costs: list[np.ndarray], total: int) -> list[int]:
    """A threshold for each part, -1 (not probed) or more, that add up to ``total`` at the
    lowest cost; ``costs[i][t]`` is the cost of threshold t in part i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (sofar, chosen) in best.items():
            for t in range(-1, len(cost)):
                now = sofar + (cost[t] if t >= 0 else 0)
                if used + t not in step or now < step[used + t][0]:
                    step[used + t] = (now, [*chosen, t])
        best = step
    return best[total][1]


def probe_plan(fps: DataFrame, max_bits: int, parts: int) -> list[tuple[list[int], int]]:
    """The bits and the threshold of each part, from counts over all fingerprints."""
    def pairs(values: np.ndarray) -> np.ndarray:
        bits = _bits(values).astype(np.float32)
        return (bits.T @ bits).ravel()

    def joint(values: np.ndarray) -> np.ndarray:
        bits = _bits(values).astype(np.int64)
        return np.concatenate([np.bincount(bits[:, g[:SAMPLED_BITS]] @ (1 << np.arange(len(g[:SAMPLED_BITS]))),
                                           minlength=1 << SAMPLED_BITS) for g in groups])

    together = _counted(fps, pairs, BITS * BITS).reshape(BITS, BITS)
    n = float(fps.count())
    groups = group_bits(together, n, parts)
    counts = _counted(fps, joint, parts << SAMPLED_BITS).reshape(parts, -1)
    share = np.diag(together) / max(n, 1)
    costs = []
    for group, count in zip(groups, counts, strict=True):
        probes = np.cumsum([len(list(combinations(group, e))) for e in range(max_bits + 1)])
        costs.append(candidate_pairs(count, share[group[SAMPLED_BITS:]], max_bits) + n * probes)
    return list(zip(groups, allocate(costs, max_bits - parts + 1), strict=True))


def _probes(fps: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``part, value, fp``: the value of each probed part, and its variants within the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part, (bits, most) in enumerate(plan):
                mask = np.uint64(sum(1 << b for b in bits))
                for e in range(most + 1):
                    for flips in combinations(bits, e):
                        value = (fp.view(np.uint64) & mask) ^ np.uint64(sum(1 << b for b in flips))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(fp), part, np.int32)), pa.array(value.view(np.int64)),
                             pa.array(fp)], ["part", "value", "fp"])

    return fps.select("fp").mapInArrow(run, "part int, value long, fp long")


def spanning_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``max_bits`` of each other, one per fingerprint at most."""
    free, links = np.unique(fps), []
    while len(free):
        front, free = free[:1], free[1:]
        root = int(front[0])
        while len(front) and len(free):
            near = np.zeros(len(free), bool)
            for value in front:
                near |= np.bitwise_count(free ^ value) <= max_bits
            front, free = free[near], free[~near]
            links += [(int(x), root) for x in front]
    return links


def _verified(probes: DataFrame, max_bits: int) -> DataFrame:
    """Links within each probed value; a task holds one value's fingerprints at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        key = None

        def linked(groups: list[np.ndarray]) -> list[tuple[int, int]]:
            return [x for g in groups if len(g) > 1 for x in spanning_links(g, max_bits)]

        def rows(links: list[tuple[int, int]]) -> pa.RecordBatch:
            both = np.array(links, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            part, value, fp = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns)
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(value) != 0)) + 1
            groups = np.split(fp, cuts)
            if key == (part[0], value[0]):
                held.append(groups.pop(0))
            if groups:
                yield rows(linked(([np.concatenate(held)] if held else []) + groups[:-1]))
                held, key = [groups[-1]], (part[-1], value[-1])
        if held:
            yield rows(linked([np.concatenate(held)]))

    return (probes.repartition("part", "value").sortWithinPartitions("part", "value")
            .mapInArrow(run, "a long, b long"))


def _links_in_dense(fps: DataFrame) -> DataFrame:
    """Links within 2 bits, for fingerprints that share a part with very many others.

    Two fingerprints differ in 2 bits or fewer exactly if one value lies within 1 bit of
    both. Every fingerprint goes to the 65 values within 1 bit of it and links to the
    smallest one there; at most 65 fingerprints meet at a value, however many are similar.
    """
    flips = [0, *(1 << b if b < 63 else -(1 << 63) for b in range(BITS))]
    near = fps.select("fp", F.explode(F.array(*(F.lit(f) for f in flips))).alias("flip"))
    near = near.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    met = near.groupBy("middle").agg(F.collect_set("fp").alias("fps")).where("size(fps) > 1")
    return (met.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a <> b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2, parts: int = 3, seed: int = 42,
                    dense: int = 2000) -> DataFrame:
    """``doc_id, fp, component_id`` per row: the SimHash of ``shingle``-word shingles, and the
    smallest id that links of up to ``max_bits`` (0, 1 or 2) differing bits reach.

    Equal fingerprints are compared once. A part's value that more than ``dense``
    fingerprints probe is linked through shared neighbours instead of comparing all of its
    fingerprints in one task; the links found connect the same documents.
    Null and wordless texts have fingerprint 0 and link like any other; rows without an id
    get a component but never name one, unless it has no id at all. Repeated rows repeat
    their result, an empty table gives none, and other columns are not read.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    marked = materialize(fingerprints(docs, id_col, text_col, shingle, seed), "fingerprints")
    fps = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    probes = materialize(_probes(fps, probe_plan(fps, max_bits, parts)), "probes")
    crowded = probes.groupBy("part", "value").count().where(F.col("count") > dense).drop("count")
    links = _verified(probes.join(crowded, ["part", "value"], "left_anti"), max_bits)
    tight = probes.join(crowded, ["part", "value"], "left_semi").select("fp").distinct()
    if max_bits == 2:
        links = links.unionByName(_links_in_dense(tight))
    elif max_bits == 1:
        flips = F.array(*(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(BITS)))
        moved = tight.select(F.col("fp").alias("a"), F.explode(flips).alias("flip"))
        moved = moved.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("b"))
        links = links.unionByName(moved.join(tight.select(F.col("fp").alias("b")), "b").select("a", "b"))
    rooted = fps.join(connected_components(links), fps["fp"] == F.col("node"), "left")
    rooted = rooted.select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = materialize(rooted.join(named, "root").select("fp", "component_id"), "components")
    return marked.join(component, "fp").select("doc_id", "fp", "component_id")
