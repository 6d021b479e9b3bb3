"""Tokens, packing, personal data, toxicity and chat transcripts."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from rillflow.llm import bpe, packing, pii
from rillflow.llm.chat import END, perspectives
from rillflow.llm.toxicity import WordHashes, log_ratios, pair_ratios, toxicity_scorer, word_pairs, words

# Made-up texts with odd spacing, scripts, special tokens and a very long word.
TEXTS = [None, "", " ", "a  b\n\n c ", "don't we'll x's ''s '", "<|endoftext|> and <|endoftext|>", "é ẞ 日本 😀 ٣",
         "word " * 3000, "z" * 20_000, "the same", "the same"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", "x", 0)], "doc_id long, text string, ids string, start int")


def test_ids_and_texts_match_the_tokenizer(docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = bpe.encode_decode(docs, tokenizer).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == text


def test_random_texts_split_like_the_tokenizer(tokenizer):
    library, content = Tokenizer.from_file(tokenizer), open(tokenizer, encoding="utf-8").read()
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab's tl  \n\té1　!?re", k=draw.randint(0, 40))) for _ in range(3000)]
    own = packing.fast_encoder(content, bpe.character_classes()).texts(t.encode() for t in texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in own] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_pieces_fill_every_sequence(docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = packing.pack(docs.repartition(3), tokenizer, window=64).collect()
    sequences, texts = {}, {}
    for row in rows:
        assert row.length == len(row.ids) // 4 > 0
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        texts.setdefault(row.doc_id, []).append((row.start, bytes(row.ids)))
    for number, pieces in sequences.items():
        ends = [0, *(o + n for o, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1]
        assert ends[-1] == 64 or number == max(sequences)
    assert sorted(sequences) == list(range(len(sequences)))
    for doc_id, pieces in texts.items():
        text = "no id" if doc_id is None else TEXTS[doc_id] or ""
        ids = np.frombuffer(b"".join(p for _, p in sorted(pieces)), "<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 1]


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _plain(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
            if {"email": True, "ip": all(int(p) < 256 for p in match[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, *match.span()


def test_patterns_match_plain_expressions():
    draw = random.Random(4)
    for alphabet in ("a1@.-+ ()_%é9", "12.25", "45 -0"):
        for _ in range(3000):
            text = "".join(draw.choices(alphabet, k=draw.randint(0, 40)))
            assert pii.pattern_spans(text) == list(_plain(text))


def test_model_adds_unseen_contacts_and_leaves_clean_text(spark):
    # All numbers, addresses and keys are made up.
    texts = ["ring (415) 555-0199 now", 'key = "0f3a9c4b7d2e8a1f6c5b4d3e2f1a0b9c8d7e6f5a"', "mail é@b.example.com +1 (017) 555-7713",
             "nothing here, just 12 words and 3 numbers", None, "", "a" * 200_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, base int")
    found = {r.doc_id: ([s.kind for s in r.base], [texts[r.doc_id][s.start:s.end] for s in r.added])
             for r in pii.find_personal_data(docs).collect()}
    assert found[0] == ([], ["(415) 555-0199"])
    assert found[1] == ([], ["0f3a9c4b7d2e8a1f6c5b4d3e2f1a0b9c8d7e6f5a"])
    assert found[2][0] == ["phone"] and all(found[i] == ([], []) for i in (3, 4, 5, 6))
    clean = [r.text for r in docs.select(pii.redactor()("text").alias("text")).collect()]
    assert clean[0] == "ring <contact> now" and clean[3:] == texts[3:]


def test_toxicity_learns_from_labels_and_not_from_held_out_rows(spark):
    draw = random.Random(6)
    common = ["".join(draw.choices("aeinrst", k=5)) for _ in range(300)]
    rows, labels = [(10_000, None), (10_001, "")], [(10_000, None), (None, 1)]
    for i in range(900):
        words = draw.choices(common, k=60)
        toxic = i % 4 == 0
        if toxic:
            words[draw.randrange(60)] = draw.choice(["grumbol", "snarfel"])  # made-up insults
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic) if i % 3 else int(not toxic)))  # every third label is wrong, and held out
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    from pyspark.sql import functions as F
    score = toxicity_scorer(docs, marks, F.col("doc_id") % 3 == 0)
    found = {r.doc_id: r.found for r in docs.select("doc_id", score("text").alias("found")).collect()}
    right = [(found[i] >= 0.5) == (i % 4 == 0) for i in range(0, 900, 3)]
    assert sum(right) > 0.97 * len(right) and max(found[10_000], found[10_001]) < 0.5
    unlabelled = toxicity_scorer(docs.limit(0), marks.limit(0))
    assert {r[0] for r in docs.select(unlabelled("text") < 0.01).collect()} == {True}


def test_rare_toxic_words_count_beyond_the_regression_sample(spark):
    draw = random.Random(7)
    common = ["".join(draw.choices("aeinrst", k=5)) for _ in range(300)]
    rows = []
    for i in range(3000):
        words = draw.choices(common, k=40)
        if i % 4 == 0:
            words[draw.randrange(1, 40)] = "snarfel" if i % 100 else "grumbol"  # made-up insults, one of them rare
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity_scorer(docs, docs.select("doc_id", "toxic"), fit_rows=300)
    plain = " ".join(common[:39])
    new = spark.createDataFrame([(0, plain), (1, plain + " grumbol")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in new.select("doc_id", score("text").alias("score")).collect()}
    assert found[0] < 0.5 < found[1]


def test_every_word_is_smoothed_through_the_shared_counts(spark):
    # Made-up counts: words of both classes, of one class only, and rare ones.
    counts = {"both": (9, 7), "insult": (5, 0), "rare insult": (1, 0), "plain": (0, 40), "rare": (0, 2), "rare in both": (2, 1)}
    hashed = {word: i + 1 for i, word in enumerate(counts)}
    rows = [(hashed[word], *both) for word, both in counts.items()]
    keys, ratios, rest = log_ratios(spark.createDataFrame(rows, "word long, toxic long, ordinary long"))
    found = dict(zip(keys.tolist(), ratios.tolist()))
    totals = [sum(c[k] for c in counts.values()) for k in (0, 1)]
    held = [sum(min(c[k], 2) for c in counts.values()) for k in (0, 1)]
    for word, both in counts.items():
        shared = (sum(both) + 1) / (sum(totals) + len(counts))
        toxic, ordinary = ((max(both[k] - 2, 0) + held[k] * shared) / totals[k] for k in (0, 1))
        assert found.get(hashed[word], rest) == pytest.approx(np.log(toxic / ordinary), abs=1e-5), word
    assert found[hashed["plain"]] < 0 < found[hashed["insult"]]


def test_words_are_judged_by_the_word_before(spark):
    draw = random.Random(8)
    common = ["".join(draw.choices("aeinrst", k=5)) for _ in range(200)]
    rows = []
    for i in range(2000):
        said = draw.choices(common, k=40)
        # A made-up insult of two words, which ordinary texts hold too, but the other way round.
        said[20:22] = ["grum", "bol"] if i % 4 == 0 else ["bol", "grum"]
        rows.append((i, " ".join(said), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity_scorer(docs, docs.select("doc_id", "toxic"))
    plain = " ".join(common[:38])
    new = spark.createDataFrame([(0, plain + " bol grum"), (1, plain + " grum bol")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in new.select("doc_id", score("text").alias("score")).collect()}
    assert found[0] < 0.5 < found[1]


def test_pair_ratios_match_plain_counting(spark):
    draw = random.Random(10)
    vocabulary = [f"w{i}" for i in range(30)]
    rows = [(i, " ".join(draw.choices(vocabulary, range(1, 31), k=draw.randrange(60))), i % 3 // 2) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    others = docs.selectExpr("doc_id + 1000 as doc_id", "text")  # without labels
    counts = word_pairs(docs.select("doc_id", "text").union(others), docs.select("doc_id", "toxic"), 4)
    keys, after, table = pair_ratios(counts)
    pairs, said = ({}, {}), ({}, {})
    for _, text, toxic in rows:
        for before, word in zip([None, *text.split()], text.split()):
            pairs[toxic][before, word] = pairs[toxic].get((before, word), 0) + 1
            said[toxic][word] = said[toxic].get(word, 0) + 1
    follows = [{w: sum(pair[1] == w for pair in pairs[c]) for w in vocabulary} for c in (0, 1)]
    total = [sum(f.values()) for f in follows]
    shared = {w: (follows[0][w] + follows[1][w] + 1) / (sum(total) + len(vocabulary)) for w in vocabulary}

    def likely(c, word, before=None):
        lower = (max(follows[c][word] - 2, 0) + sum(min(n, 2) for n in follows[c].values()) * shared[word]) / total[c]
        if before is None:
            return lower
        left = sum(max(n - 2, 0) for pair, n in pairs[c].items() if pair[0] == before)
        return (max(pairs[c].get((before, word), 0) - 2, 0) + (said[c][before] - left) * lower) / said[c][before]

    hashes = words(" ".join(vocabulary), WordHashes())
    off = []
    for before, hashed in zip(vocabulary, hashes & np.uint64(0xFFFFFFFF)):
        found = table.ratios(hashes, np.full(len(hashes), hashed)) + after[keys == hashed].sum()
        expected = [np.log(likely(1, w, before) / likely(0, w, before)) - np.log(likely(1, w) / likely(0, w)) for w in vocabulary]
        off.extend(np.abs(found - expected))
    assert len(off) == 900 and max(off) < 0.1251  # Ratios of pairs are kept in steps of a quarter.


def rows_from_python(plan):
    """The most rows that one Python step of an executed plan returned."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return rows_from_python(plan.executedPlan())
    if plan.getClass().getSimpleName().endswith("QueryStageExec"):
        return rows_from_python(plan.plan())
    own = plan.metrics().get("pythonNumRowsReceived")
    below = plan.children()
    return max([own.get().value() if own.isDefined() else 0, *(rows_from_python(below.apply(i)) for i in range(below.size()))])


def test_words_are_not_counted_in_more_places_as_the_labels_grow(spark):
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame([(i, " ".join(draw.choices(vocabulary, k=200)), i % 2) for i in range(200)],
                                 "doc_id long, text string, toxic int")
    counts = word_pairs(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), 64)
    found = counts.collect()
    pairs = sum(row.before is not None for row in found)
    assert len(found) - pairs == 300 and sum(row.toxic_times + row.ordinary_times for row in found) == 200 * 200
    assert 300 + pairs < rows_from_python(counts._jdf.queryExecution().executedPlan()) <= 8 * 300 + pairs


def test_every_speaker_gets_a_perspective(spark):
    # A made-up conversation of three, with a repeated turn and a marker in a text.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", f"Hello{END}"), (1, 2, "bob", f"Hello{END}"),
            (1, 3, None, None), (None, None, "eve", "?")]
    found = perspectives(spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, mask string"))
    views = {(r.conv_id, r.speaker): r for r in found.collect()}
    assert set(views) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "eve")}
    view = views[1, "bob"]
    assert view.text.split("\n") == ["<|im_start|>system", "Be kind.<|im_end|>", "<|im_start|>user name=ann", "Hi<|im_end|>",
                                     "<|im_start|>assistant", "Hello< |im_end|><|im_end|>",
                                     "<|im_start|>user name=unknown", "<|im_end|>", ""]
    assert [view.text[m.start:m.end] for m in view.mask] == ["Hello< |im_end|><|im_end|>"]
    parts = perspectives(spark.createDataFrame([(5, i, "ann", str(i)) for i in range(10)], "conv_id int, turn int, role string, text string"), 4)
    assert sorted((r.part, len(r.mask)) for r in parts.collect()) == [(0, 4), (1, 4), (2, 2)]


def test_every_part_of_a_dialogue_matches_a_plain_rendering(spark):
    # Made-up dialogues: long ones, copies of numbered turns, and turns without a number that say the same.
    draw = random.Random(9)
    rows = [(conv, draw.choice([None, *range(12)]), draw.choice(["ann", "bob", "eve"]), draw.choice(["yes", "no", "?"]))
            for conv in range(12) for _ in range(conv * 2 + 1)] + [(conv, -1, "system", "Be kind.") for conv in range(12)]
    rows += rows[::7]
    found = perspectives(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(3), 5).collect()
    expected = {}
    for conv in range(12):
        own = [r[1:] for r in rows if r[0] == conv]
        turns = sorted([t for t in own if t[0] is None], key=str) + sorted({t for t in own if t[0] is not None})
        for speaker in {role for _, role, _ in turns} - {"system"}:
            for part in range(0, len(turns), 5):
                shown = [t for t in turns[:5] if t[1] == "system"] * (part > 0) + turns[part:part + 5]
                text, mask = "", []
                for _, role, said in shown:
                    who = role if role == "system" else "assistant" if role == speaker else f"user name={role}"
                    text += f"<|im_start|>{who}\n"
                    mask += [(len(text), len(text + said + END))] * (role == speaker)
                    text += f"{said}{END}\n"
                expected[conv, speaker, part // 5] = text, mask
    assert {(r.conv_id, r.speaker, r.part): (r.text, [tuple(m) for m in r.mask]) for r in found} == expected
    assert len(found) == len(expected)
    assert perspectives(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
