"""Exact, near, byte-string and word-sequence de-duplication against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from rillflow.llm import passages, simhash, substring_dedup, suffix_dedup
from rillflow.llm.components import connected_components
from rillflow.llm.exact_dedup import duplicate_groups
from rillflow.llm.substring_dedup import remove_repeated_words
from rillflow.llm.suffix_dedup import remove_repeated_bytes

# Made-up documents: odd texts, copies, near copies and shared passages.
RANDOM = random.Random(11)


def _prose(words: int) -> str:
    return " ".join("".join(RANDOM.choices("aeilnorst", k=RANDOM.randint(2, 7))) for _ in range(words))


PASSAGE = _prose(60)
BASE = _prose(300)
TEXTS = [None, "", "  \n ", "one", "Same Text", "same text", "SAME TEXT", "É", "é", "word " * 400, "x" * 90_000,
         BASE, BASE, BASE.replace(" ", "\t"), BASE + " end", _prose(200) + "\n" + PASSAGE, PASSAGE + " " + _prose(90),
         _prose(30) + " " + PASSAGE + "  " + PASSAGE, "日本語 " * 60, *(_prose(80) for _ in range(20))]
DOCS = [(i * 7 % 101, text) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    """With a row without id, and columns named like results."""
    rows = [(i, t, "a", 1, "b") for i, t in [*DOCS, (None, BASE)]]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, spans int, fp string").repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _lower(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("digest", [lambda t: hashlib.sha256(t).digest(), lambda t: bytes([len(t) % 3])])
def test_exact_groups_compare_whole_texts(docs, digest):
    rows = duplicate_groups(docs, digest=digest).collect()
    assert len(rows) == len(DOCS) + 1
    texts = dict(DOCS)
    for row in rows:
        text = _lower(texts.get(row.doc_id, BASE))
        same = [i for i, t in DOCS if _lower(t) == text]
        extra = text == _lower(BASE)  # the row without id has this text
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same) + extra, row.doc_id == max(same))


def test_repeated_rows_are_all_kept(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "A"), (2, "A")], "doc_id long, text string")
    assert sorted((r.doc_id, r.kept, r.group_size) for r in duplicate_groups(docs).collect()) == [
        (1, False, 3), (2, True, 3), (2, True, 3)]


def _fingerprint(text):
    words = _lower(text).split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def test_fingerprints_match_the_definition():
    for _, text in DOCS:
        assert simhash.fingerprint((text or "").encode()) == _fingerprint(text)


def _components(values, most):
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if bin(a ^ b).count("1") <= most and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {v: new if r == old else r for v, r in root.items()}
    return root


@pytest.mark.parametrize(("dense", "max_bits"), [(2000, 2), (1, 2), (1, 1), (2000, 0)])
def test_near_duplicates_link_all_close_fingerprints(docs, dense, max_bits):
    """The same components whether crowded values are compared or linked through neighbours."""
    rows = simhash.near_duplicates(docs, dense=dense, max_bits=max_bits).collect()
    prints = {i: _fingerprint(t) for i, t in DOCS}
    root = _components(sorted(set(prints.values())), max_bits)
    for row in rows:
        own = root[prints.get(row.doc_id, _fingerprint(BASE))]
        assert row.component_id == min(i for i, p in prints.items() if root[p] == own)


def test_thresholds_keep_the_pigeonhole_sum():
    costs = [np.array([5.0, 50.0, 90.0]), np.array([1.0, 2.0, 3.0]), np.array([8.0, 9.0, 99.0])]
    assert simhash.allocate(costs, 0) == [-1, 2, -1]
    groups = simhash.group_bits(np.eye(64) * 5, 10, 3)
    assert sorted(b for g in groups for b in g) == list(range(64))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (98, 99), (7, 7)], "a long, b long")
    found = {(r.node, r.root) for r in connected_components(links).collect()}
    assert found == {(i, 0) for i in range(41)} | {(98, 98), (99, 98)}


def _without_repeats(units_of, window, within, docs=DOCS):
    seen, kept = set(), {}
    for doc_id, text in sorted(docs):
        units = units_of((text or "").encode())
        gone, own = [False] * len(units), set()
        for i in range(len(units) - window + 1):
            part = tuple(units[i:i + window])
            if part in seen or within and part in own:
                gone[i:i + window] = [True] * window
            own.add(part)
        seen |= own
        kept[doc_id] = len(units), sum(gone), [u for u, g in zip(units, gone) if not g]
    return kept


def test_repeated_bytes_go_from_later_documents(docs):
    expected = _without_repeats(lambda t: t[:2000], 50, False)
    for row in remove_repeated_bytes(docs).collect():
        if row.doc_id is None:
            assert bytes(row.kept) == BASE.encode()
        elif row.n_bytes <= 2000:
            assert (row.n_bytes, row.n_removed, list(row.kept)) == expected[row.doc_id]
            assert (row.n_spans > 0) == (row.n_removed > 0)


def test_repeated_word_sequences_go_from_later_places(docs):
    expected = _without_repeats(bytes.split, 20, True)
    for row in remove_repeated_words(docs).collect():
        if row.doc_id is None:
            assert row.n_removed == 0
        else:
            assert (row.n_words, row.n_removed, row.kept.encode().split()) == expected[row.doc_id]


@pytest.mark.parametrize(("remove", "units_of", "window", "within"), [
    (remove_repeated_bytes, bytes, 50, False), (remove_repeated_words, bytes.split, 20, True)])
def test_repeats_are_found_across_many_groups_and_shards(spark, monkeypatch, remove, units_of, window, within):
    """Passages of made-up texts, each in several documents."""
    monkeypatch.setattr(passages, "GROUP_BYTES", 3000)
    monkeypatch.setattr(passages, "SHARD_BYTES", 5000)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 4000)
    shared = [_prose(30) for _ in range(12)]
    texts = [(i * 13 % 211, " ".join([_prose(20), shared[i % 12], _prose(9), shared[i * 5 % 7]])) for i in range(90)]
    expected = _without_repeats(units_of, window, within, texts)
    rows = remove(spark.createDataFrame(texts, "doc_id long, text string").repartition(3)).collect()
    assert len(rows) == 90
    for row in rows:
        assert (row[1], row.n_removed) == expected[row.doc_id][:2]


def test_a_long_text_of_one_character_has_few_stretches(spark):
    units = suffix_dedup.BYTE_HASHES[np.full(5_000_000, ord("-"))]
    first, last, _ = passages.anchored(units, 50, 16, merge=True)
    assert len(first) < 2000 and first[0] == 0 and last[-1] == 5_000_000 - 50
    assert (first[1:] == last[:-1] + 1).all()
    docs = spark.createDataFrame([(1, "-" * 2_000_000), (2, "a" + "-" * 1_500_000)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeated_bytes(docs).collect()) == [(1, 0), (2, 1_500_000)]


@pytest.mark.parametrize(("module", "name", "remove", "units_of", "window", "within"), [
    (suffix_dedup, "SuffixLevels", remove_repeated_bytes, bytes, 50, False),
    (substring_dedup, "SuffixAutomaton", remove_repeated_words, bytes.split, 20, True)])
def test_a_common_line_does_not_meet_in_one_index(spark, monkeypatch, module, name, remove, units_of, window, within):
    """A line that stands in all documents, each time in other surroundings (made up)."""
    class Small(getattr(module, name)):
        capacity = 1000

        def add(self, stretches):
            assert sum(s[2] for s in stretches) <= 3 * self.capacity
            return super().add(stretches)

    monkeypatch.setattr(module, name, Small)
    line = _prose(21)
    texts = [(i, f"{_prose(25)} {line} {_prose(25)}") for i in range(600)]
    expected = _without_repeats(units_of, window, within, texts)
    rows = remove(spark.createDataFrame(texts, "doc_id long, text string").repartition(6)).collect()
    assert len(rows) == 600 and sum(r.n_removed > 0 for r in rows) == 599
    for row in rows:
        kept = row.kept if isinstance(row.kept, (bytes, bytearray)) else row.kept.encode()
        assert (row[1], row.n_removed, list(units_of(bytes(kept)))) == expected[row.doc_id]


def test_empty_tables(no_docs):
    for found in (duplicate_groups, simhash.near_duplicates, remove_repeated_bytes, remove_repeated_words):
        assert found(no_docs).count() == 0
