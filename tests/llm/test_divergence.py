"""Differences between sources against a direct sum over all terms."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rillflow.llm import divergence
from rillflow.llm.divergence import source_divergence

# Made-up documents: skewed word counts, letters outside ASCII, nulls and rows without terms.
RANDOM = random.Random(5)
WORDS = ["The", "the", "été", "ÉTÉ", "日本", "x", *(f"w{c}" for c in "abcdefghijklmnop"), "it's", "a1b2"]
LANGS, SOURCES = ["en", "fr", None], ["web", "news", "books", "", None]


def _text():
    return " ".join(RANDOM.choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))], k=RANDOM.randint(0, 60)))


ROWS = [(_text(), RANDOM.choice(LANGS), RANDOM.choice(SOURCES)) for _ in range(400)]
ROWS += [(None, "en", "silent"), ("rare words only", "xx", "a"), ("12 34", "xx", "b"), ("the " * 3000, "fr", "web")] * 2


def _expected(rows, least_docs, top_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang, source in counts:
        terms = [t for t, n in docs[lang].items() if n >= least_docs]
        whole = sum((c for (other, _), c in counts.items() if other == lang), Counter())

        def share(count):
            total = sum(count[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in terms}

        def difference(p, q):
            return (p - q) * (p - q) // (p + q)

        own, every = share(counts[lang, source]), share(whole)
        pairs = []
        for other_lang, other in counts:
            if other_lang == lang and other != source:
                shares = share(counts[lang, other])
                pairs.append((-sum(difference(own[t], shares[t]) for t in terms), other.encode(), other))
        top = [(-difference(own[t], every[t]), t.encode(), t) for t in terms if counts[lang, source][t] and own[t] > every[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(top)[:top_terms])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_matches_a_direct_sum(spark, monkeypatch, small):
    if small:  # many partial results
        monkeypatch.setattr(divergence, "MOST_TERMS", 20)
        monkeypatch.setattr(divergence, "TERMS_AT_ONCE", 3)
    docs = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "text string, lang string, source string, n int, term string")
    found = source_divergence(docs.repartition(5), least_docs=10, top_terms=4).collect()
    expected = _expected(ROWS, 10, 4)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("cells", [10, 2_000_000])
def test_bitmaps_give_the_sum_over_terms(monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS_AT_ONCE", cells)
    draw = np.random.default_rng(2)
    counts = draw.poisson(1 / np.arange(0.01, 2, 0.01), (6, 199)) * draw.integers(0, 2, (6, 199))
    counts[4] = 0
    group, term = np.nonzero(counts)
    found = divergence.pair_differences(group, term, counts[group, term], 199, counts.sum(1), 199)
    share = 1 + 10**9 * (counts + 2) // (counts.sum(1, keepdims=True) + 2 * 199)
    for a, b in itertools.permutations(range(6), 2):
        assert found[a, b] == ((share[a] - share[b]) ** 2 // (share[a] + share[b])).sum()


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 9)
    text = b"One two, three-FOUR " + "é".encode() * 20 + b" five"
    assert sum(divergence._pieces(text), []) == [b"one", b"two", b"three", b"four", "é".encode() * 20, b"five"]


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
