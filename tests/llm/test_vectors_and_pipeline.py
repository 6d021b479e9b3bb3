"""Vector search against brute force, and the corpus pipeline from end to end."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from rillflow.llm.vector_search import top_inner_products


def test_top_products_match_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = {i: draw.normal(size=24).round(1).tolist() for i in range(300)}
    vectors |= {300: vectors[0], 301: vectors[0], 302: [1.5] * 24, 303: [2.0, 1.0]}
    odd = [(400, None), (401, [None] * 24), (402, [float("nan")] * 24), (420, [float("inf")] * 24), (None, [9.0] * 24), (0, vectors[0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, score int")
    rows = top_inner_products(table.repartition(3), F.col("id") % 20 == 0, k=5).collect()
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items() if len(v) == 24}
    expected = set()
    for query in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert top_inner_products(table.limit(0), F.col("id") == 0, k=5).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, f"{data_root}/sf0.001")
        assert after.columns == docs.columns
        assert 0.6 * before < after.count() <= docs.count()
        docs = after
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_root}/sf0.001")
    assert pieces.select("doc_id").distinct().count() == docs.count()
