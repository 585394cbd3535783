"""Ranked search and hard negatives against brute force, on rows made up here."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rarewatch.llm import hard_negatives, ranked_search


def brute_ranking(docs, items, count):
    terms = lambda t: re.findall(ranked_search.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = {i: Counter(terms(t)) for i, t in docs}
    found = {i: c for i, c in found.items() if c}
    total, length = len(found), sum(sum(c.values()) for c in found.values())
    holding = Counter(t for c in found.values() for t in c)
    result = []
    for item, text in items:
        scored = []
        for i, c in found.items():
            m = 50 + (50 * sum(c.values()) * total) // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            scored.append((-score, i))
        result += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:count], 1) if s < 0]
    return sorted(result)


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 150)
    monkeypatch.setattr(ranked_search, "STRETCH_DOCS", 16)
    monkeypatch.setattr(ranked_search, "TEXT_BYTES", 40)
    rng = np.random.default_rng(1)
    words = np.array([f"w{i}" for i in range(300)] + ["Été", "A-b", "x y", "__"])
    text = lambda n: " ".join(words[np.minimum(rng.zipf(1.3, n) - 1, len(words) - 1)])
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(600)]
    docs += [(600 + i, docs[0][1]) for i in range(70)] + [(700, None), (701, ""), (702, "..."), (703, "w" * 500)]
    items = [(i, text(12)) for i in range(12)] + [(50, None), (51, "nowhere"), (52, "W1 w1 w299")]
    got = ranked_search.best_documents(
        spark.createDataFrame([(i, t, 0.0) for i, t in docs], "doc_id long, text string, score double").repartition(3),
        spark.createDataFrame([*items, (None, "w1")], "item_id long, text string"), count=20)
    assert sorted(map(tuple, got.collect())) == brute_ranking(docs, items, 20)


def test_ranking_of_empty_tables_and_several_parts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"one two w{i}") for i in range(9)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"w{i} one") for i in range(5)], "item_id long, text string")
    for some_docs, some_items in ((docs.limit(0), items), (docs, items.limit(0))):
        assert ranked_search.best_documents(some_docs, some_items).count() == 0
    whole = sorted(ranked_search.best_documents(docs, items).collect())
    monkeypatch.setattr(ranked_search, "ITEM_CHARS", 10)
    assert sorted(ranked_search.best_documents(docs, items).collect()) == whole and len(whole) == 45


def brute_negatives(rows, is_anchor, positives, negatives, percent):
    rows = [(i, v, label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = {i: np.floor(256 * np.array(v)) for i, v, _ in rows}
    result = []
    for anchor, _, label in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-int(whole[i] @ whole[anchor]), i, other) for i, _, other in rows
                        if len(whole[i]) == len(whole[anchor]))
        for minus, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            near = [s for s in scored if s[2] != label and percent * -minus <= 100 * -s[0] <= 100 * -minus]
            result += [(anchor, positive, rank, i, -minus, -m) for rank, (m, i, _) in enumerate(near[:negatives], 1)]
    return sorted(result)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    for name, size in (("TILE_VECTORS", 100), ("BLOCK_ANCHORS", 8), ("LEAF_VECTORS", 8), ("CHILDREN", 3)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4).tolist(), int(rng.integers(0, 3))) for i in range(600)]
    # A large group of equal vectors under two labels, and odd rows.
    rows += [(600 + i, [0.5, 0.5, 0.25, -1.0], i % 2) for i in range(300)]
    rows += [(1000, None, 0), (1010, [1.0, None, 0.0, 0.0], 0), (1020, [1.0, float("nan"), 0.0, 0.0], 0),
             (1030, [float("inf")] * 4, 1), (1040, [1.0] * 4, None), (1050, [1.0, 2.0], 0), (1051, [1.0, 2.0], 0),
             (1052, [1.0, 1.9], 1), (1060, [0.0] * 4, 2), (1070, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = hard_negatives.mine_hard_negatives(vectors.withColumn("rank", F.lit("x")), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows, lambda i: i % 10 == 0, 5, 5, 80)


def test_hard_negatives_of_an_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).count() == 0
