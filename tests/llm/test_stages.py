"""The stages of the corpus pipeline on odd rows, and tiles of vectors in several tasks. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellpulse.llm import line_dedup, mixing, near_duplicates, neighbours, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, n int"


def prose(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijkl", k=pick.randint(3, 8))) for _ in range(n))


def _frame(spark, texts: list[tuple]):
    return spark.createDataFrame([(i, text, None, "s", None, "x", 7) for i, text in texts], SCHEMA)


def _kept(frame) -> Counter:
    return Counter((row["doc_id"], row["text"]) for row in frame.collect())


@pytest.mark.parametrize("stage", [quality.good_documents, line_dedup.without_repeated_lines, near_duplicates.one_of_each_group, mixing.mixed_documents])
def test_stages_take_odd_and_empty_tables(spark, stage):
    odd = _frame(spark, [(None, None), (1, None), (1, ""), (2, " \n"), (3, prose(1, 9_000)), (3, prose(1, 9_000)), (None, prose(2))])
    assert stage(odd).columns == odd.columns and stage(odd).count() >= 1
    assert stage(odd.limit(0)).count() == 0


def test_good_prose_stays_and_junk_goes(spark):
    texts = [(k, prose(k)) for k in range(40)] + [(k, "### $$$ " * 40) for k in range(35, 50)] + [(60, "too short"), (61, None)]
    kept = _kept(quality.good_documents(_frame(spark, texts)))
    assert kept == Counter(texts[:40])


def test_one_row_of_each_group_stays(spark):
    base, clean = prose(1), prose(2)
    texts = [(5, base), (7, base + " more"), (7, clean), (8, prose(3)), (8, prose(3)), (None, base), (9, ""), (9, ""), (10, None)]
    kept = _kept(near_duplicates.one_of_each_group(_frame(spark, texts)))
    assert kept == Counter([(5, base), (7, clean), (8, prose(3)), (9, ""), (9, ""), (10, None)])


def test_tiles_of_vectors_go_to_several_tasks(spark, monkeypatch):
    """Also above the broadcast limit, and with results equal to all inner products."""
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 20)
    vectors = np.random.default_rng(1).normal(size=(200, 8))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        found = neighbours.nearest(frame, F.col("vec_id") % 2 == 0, k=5).collect()
        plan = neighbours.nearest(frame, F.col("vec_id") % 2 == 0, k=5)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"hashpartitioning\(width#\d+L?, query_block#\d+L?, row_block#", plan)
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    want = {(q, rank + 1, int(v)) for q in range(0, 200, 2) for rank, v in enumerate(np.argsort(-products[q])[:5])}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == want
