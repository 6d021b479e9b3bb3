"""Consistent hashing into shards against the scalar algorithm, and what it promises."""

import zlib

import numpy as np
import pytest

from rillflow.llm.sharding import assign_shards, jump_shards, write_shards


def _jump(key, shards):
    shard, ahead = -1, 0
    while ahead < shards:
        shard = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_matches_the_scalar_algorithm():
    keys = np.random.default_rng(4).integers(0, 2**64 - 1, 500, dtype=np.uint64)
    for shards in (1, 2, 16, 1000):
        assert jump_shards(keys, shards).tolist() == [_jump(int(k), shards) for k in keys]
    assert jump_shards(keys[:0], 16).tolist() == []


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: null and repeated ids, null and long texts, and columns named like results."""
    rows = [(i, f"text {i}") for i in range(3000)] + [(7, None), (7, None), (None, "a"), (None, "b"), (None, None), (5000, "é" * 200_000)]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, shard string, part int").repartition(7)


def test_every_row_has_its_own_slot(docs):
    rows = assign_shards(docs, 16).collect()
    assert len(rows) == docs.count()
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 120 < len(slots) < 260
    texts = {(r.doc_id, r.text) for r in docs.collect() if r.doc_id not in (None, 7)}
    found = {r.doc_id: r for r in rows}
    for doc_id, text in texts:
        row = found[doc_id]
        assert (row.size, row.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))


def test_one_more_shard_moves_rows_only_into_itself(docs):
    rows = assign_shards(docs, 16).collect()
    grown = {(r.doc_id, r.text_crc32): r.shard for r in assign_shards(docs.repartition(3), 17).collect()}
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {16} and len(rows) / 34 < len(moved) < len(rows) / 10
    assert all(grown[r.doc_id, r.text_crc32] == r.grown_shard for r in rows)


def test_empty_table(docs):
    assert assign_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_every_row_once(spark, docs, scratch):
    rows = docs.drop("shard")
    write_shards(rows, f"{scratch}/out", 16)
    back = spark.read.parquet(f"{scratch}/out")
    assert back.drop("shard").exceptAll(rows).count() == 0 and back.count() == rows.count()
    known = assign_shards(docs, 16).where("doc_id is not null").select("doc_id", "shard").distinct()
    assert back.where("doc_id is not null").join(known, "doc_id").where(known.shard != back.shard).count() == 0
    with pytest.raises(ValueError):
        write_shards(docs, f"{scratch}/other")
