from pathlib import Path

import math
import threading

import numpy as np
import pytest

from rarewatch.operators import training
from rarewatch.operators.resample import nearest_neighbours, oversample_minority
from rarewatch.plans import card_models
from tests.oracle import assert_same

SQL_DIR = Path(card_models.__file__).parent


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def auc(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    pos, neg = scores[labels == 1], scores[labels == 0]
    greater = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return greater / (len(pos) * len(neg))


@pytest.mark.parametrize("name", ["assemble_feature_vectors", "standardize_features",
                                  "feature_vector_summary"])
def test_feature_job_matches_sql(spark, sf01, name):
    assert_same(getattr(card_models, name)(spark, sf01), sf01, sql(name))


def test_naive_bayes_matches_closed_form(spark, sf01):
    assert_same(card_models.naive_bayes_holdout_scores(spark, sf01), sf01,
                sql("naive_bayes_holdout_scores"), places=9, rel=1e-7)


def test_holdout_model_quality_and_repeatability(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    first = sorted(tuple(r) for r in card_models.score_card_holdout(spark, data_dir).collect())
    again = sorted(tuple(r) for r in card_models.score_card_holdout(spark, data_dir).collect())
    assert first == again
    labels = [r[1] for r in first]
    assert sum(labels) >= 30
    assert auc(labels, [r[2] for r in first]) >= 0.8
    assert any(r[1] == 1 and r[3] == 1 for r in first)


def test_random_forest_quality(spark, data_root):
    rows = card_models.train_random_forest(spark, f"{data_root}/sf0.1").collect()
    labels = [r["Class"] for r in rows]
    assert sum(labels) >= 30
    assert auc(labels, [r["probability"] for r in rows]) >= 0.8
    caught = sum(1 for r in rows if r["Class"] == 1 and r["prediction"] == 1)
    assert caught / sum(labels) >= 0.6


def test_weighted_logistic_reaches_the_optimum(spark, sf01):
    got = {r["term"]: r["coefficient"] for r in card_models.train_weighted_logistic(spark, sf01).collect()}
    from rarewatch.operators import training
    from rarewatch.plans.schema import STRONG_FEATURES
    rows = training.model_rows(card_models.card_txn(spark, sf01), STRONG_FEATURES, "Class", "txn_id")
    train = rows.where("role = 'train'").select("Class", *STRONG_FEATURES).toPandas()
    x = np.column_stack([np.ones(len(train)), train[STRONG_FEATURES].to_numpy()])
    y = train["Class"].to_numpy().astype(float)
    n1 = y.sum()
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    lam = 0.001
    beta = np.zeros(x.shape[1])
    pen = np.eye(x.shape[1]) * lam
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (w * (p - y)) / w.sum() + pen @ beta
        hess = (x * (w * p * (1 - p))[:, None]).T @ x / w.sum() + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    want = dict(zip(["intercept", *STRONG_FEATURES], beta))
    for term, value in want.items():
        assert abs(got[term] - value) <= max(1e-4, 1e-3 * abs(value)), (term, got[term], value)


def test_kfold_recall(spark, data_root):
    rows = card_models.kfold_recall_estimate(spark, f"{data_root}/sf0.1").collect()
    assert sorted(r["fold"] for r in rows) == [0, 1, 2, 3, 4]
    for r in rows:
        if r["n_fraud"] >= 30:
            assert r["recall"] >= 0.6 and r["precision"] > 0


def test_folds_share_rows_prepared_once(spark, sf01, monkeypatch):
    weigh, read = training.with_class_weights, []
    monkeypatch.setattr(training, "with_class_weights",
                        lambda df, label: read.append(frozenset(df.inputFiles())) or weigh(df, label))
    assert len(card_models.kfold_recall_estimate(spark, sf01, folds=2).collect()) == 2
    assert len(read) == 2 and len(set(read)) == 1 and not any("card_txn" in name for name in read[0])


def test_rows_meet_by_key_once_and_copies_are_dropped_there(spark, capsys):
    df = spark.createDataFrame([(i % 40, i % 2, float(i % 40)) for i in range(120)] + [(None, 1, 1.0), (1, 1, 7.0)],
                               "txn_id long, Class int, a double")
    rows = training.model_rows(df, ["a"], "Class", "txn_id").sortWithinPartitions("txn_id")
    assert rows.count() == 42
    rows.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_smote_small_case(spark):
    rows = [(i, 1, float(i), float(i)) for i in range(3)] + [(10 + i, 0, 5.0 + i, -1.0) for i in range(9)]
    df = spark.createDataFrame(rows, "txn_id long, Class int, a double, b double")
    out = oversample_minority(df, ["a", "b"], "Class", "txn_id", k=2).collect()
    synthetic = [r for r in out if r["is_synthetic"]]
    assert len(out) == 12 + 6 and len(synthetic) == 6
    for r in synthetic:
        assert r["txn_id"] is None and r["Class"] == 1
        assert abs(r["a"] - r["b"]) < 1e-12 and 0.0 <= r["a"] <= 2.0
    per_source = {}
    for r in synthetic:
        per_source[r["source_txn_id"]] = per_source.get(r["source_txn_id"], 0) + 1
    assert sorted(per_source.values()) == [2, 2, 2]


def test_neighbours_match_brute_force(spark, sf01):
    from pyspark.sql import functions as F
    from rarewatch.operators import training
    from rarewatch.plans.schema import V_COLS
    feats = [*V_COLS, "Amount"]
    rows = training.model_rows(card_models.card_txn(spark, sf01), feats, "Class", "txn_id")
    pts = rows.where("Class = 1").select("txn_id", F.array(*feats).alias("v"))
    got = {}
    for r in nearest_neighbours(pts, "txn_id", 5).collect():
        got.setdefault(r["txn_id"], []).append((r["nb_rank"], r["nb_key"]))
    local = pts.toPandas()
    keys = local["txn_id"].to_numpy()
    v = np.stack(local["v"].to_numpy())
    for i, key in enumerate(keys):
        d = np.sqrt(((v - v[i]) ** 2).sum(axis=1))
        order = sorted((d[j], keys[j]) for j in range(len(keys)) if j != i)[:5]
        assert [nb for _, nb in sorted(got[key])] == [k for _, k in order]


def test_smote_balances_training_rows(spark, sf01):
    out = card_models.smote_oversample(spark, sf01)
    counts = {r["Class"]: r["count"] for r in out.groupBy("Class").count().collect()}
    assert counts[0] == counts[1]


def test_search_returns_a_ranked_leaderboard(spark, sf01):
    board = card_models.search_fraud_classifier(spark, sf01, timeout_minutes=0.0).collect()
    # A zero budget still fits and ranks one trial.
    assert len(board) == 1 and board[0]["rank"] == 1 and board[0]["model_path"]
    from rarewatch.operators.scoring import load_model
    assert load_model(board[0]["model_path"]) is not None


def test_search_fits_several_trials_at_once(spark):
    both = threading.Barrier(2, timeout=20)

    class Waiting:
        def fit(self, rows):
            return both.wait()

    rows = spark.range(1)
    trials = [training.Trial(n, "waits for the other", "", Waiting()) for n in (1, 2)]
    found = training.run_search(rows, rows, trials, "label", lambda model, valid: {"recall": 1.0})
    assert [r["trial"] for r in found] == [1, 2]


def test_explore_has_every_section(spark, sf01):
    from rarewatch.plans import card_profile
    got = {r["section"] for r in card_profile.explore_card_txn(spark, sf01).select("section").distinct().collect()}
    assert got == {"describe", "missing", "class_balance", "time_histogram", "amount_box",
                   "label_correlation", "class_separation", "density"}


def test_neighbours_with_a_hot_group_of_equal_rows(spark):
    # Made-up points: 40 copies of one vector (a hot group) plus a few others.
    rows = [(i, [1.0, 1.0]) for i in range(100, 140)] + [(1, [0.0, 0.0]), (2, [0.5, 0.5]),
                                                          (3, [3.0, 3.0]), (4, [1.0, 1.2])]
    pts = spark.createDataFrame(rows, "txn_id long, v array<double>")
    got = {}
    for r in nearest_neighbours(pts, "txn_id", 3).collect():
        got.setdefault(r["txn_id"], []).append((r["nb_rank"], r["nb_key"]))
    keys = [r[0] for r in rows]
    v = np.array([r[1] for r in rows])
    for i, key in enumerate(keys):
        d = np.sqrt(((v - v[i]) ** 2).sum(axis=1))
        want = [kk for _, kk in sorted((d[j], keys[j]) for j in range(len(keys)) if j != i)[:3]]
        assert [nb for _, nb in sorted(got[key])] == want, key


@pytest.fixture(scope="module")
def search_winner(spark, sf01):
    return card_models.train_search_winner(spark, sf01)


def test_search_in_rounds_keeps_the_better_half(search_winner):
    _, ranked = search_winner
    rounds = [r["round"] for r in ranked]
    assert len(ranked) == 9 and rounds == sorted(rounds, reverse=True)
    assert [rounds.count(r) for r in (3, 2, 1)] == [3, 2, 4]
    assert ranked[0]["recall"] == max(r["recall"] for r in ranked if r["round"] == 3)


def test_saved_winner_scores_each_transaction_once(spark, sf01, search_winner):
    rows = card_models.score_with_search_winner(spark, sf01, model_path=search_winner[0]).collect()
    txns = card_models.card_txn(spark, sf01)
    assert len(rows) == len({r["txn_id"] for r in rows}) == txns.select("txn_id").distinct().count()
    missing = {r["txn_id"] for r in txns.collect() if any(r[c] is None or math.isnan(r[c])
                                                          for c in card_models.SCORING_FEATURES)}
    assert {r["txn_id"] for r in rows if r["probability"] is None} == missing
    assert all(r["flag"] == (None if r["probability"] is None else int(r["probability"] >= 0.9)) for r in rows)


def test_saved_model_lists_its_features_and_misses_none(spark, sf01, search_winner):
    from rarewatch.operators import scoring
    model = scoring.load_model(search_winner[0])
    assert scoring.model_features(model) == card_models.SCORING_FEATURES
    with pytest.raises(ValueError, match="V14"):
        scoring.score_complete_rows(card_models.card_txn(spark, sf01).drop("V14"), model)
    with pytest.raises(ValueError, match="V14"):
        model.transform(card_models.card_txn(spark, sf01).drop("V14"))


def test_overwritten_table_leaves_one_copy(spark, scratch_dir):
    import os
    from rarewatch.sources.tables import overwrite_table
    for n in (3, 5):
        overwrite_table(spark.range(n), "rows_kept_once", path=os.path.join(scratch_dir, str(n)))
    assert spark.table("rows_kept_once").count() == 5 and os.listdir(scratch_dir) == ["3"]
