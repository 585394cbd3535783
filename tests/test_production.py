"""Retraining, the production mark, and landed files scored in one run."""

import pytest

from rarewatch.operators import scoring
from rarewatch.plans import card_models, ingest
from rarewatch.plans.card_models import CARD_FRAUD, SCORING_FEATURES
from rarewatch.sources.registry import mark_production, production_model, production_path
from rarewatch.sources.tables import load_table


def test_retraining_promotes_the_better_model(spark, sf01):
    got = {r["model"]: r for r in card_models.retrain_and_promote(spark, sf01).collect()}
    usable = lambda t: card_models.labelled_once(load_table(spark, sf01, t))
    month, week = usable("card_txn_train").count(), usable("card_txn")
    test = week.where("Time >= 432000")
    assert got["champion"]["n_train"] == month
    assert got["challenger"]["n_train"] == month + week.where("Time < 432000").count()
    assert {r["n_test"] for r in got.values()} == {test.count()}
    assert {r["n_fraud"] for r in got.values()} == {test.where("Class = 1").count()}
    merit = lambda r: tuple(-1 if r[m] is None else r[m] for m in ("recall", "precision"))
    better = merit(got["challenger"]) > merit(got["champion"])
    assert (got["challenger"]["promoted"], got["champion"]["promoted"]) == (better, not better)
    assert ("challenger" if better else "champion") in production_path(spark, CARD_FRAUD)
    assert scoring.model_features(production_model(spark, CARD_FRAUD)) == SCORING_FEATURES


def test_no_model_without_both_classes(spark, sf01, scratch_dir):
    for table in ("card_txn", "card_txn_train"):
        load_table(spark, sf01, table).where("Class = 0").write.parquet(f"{scratch_dir}/{table}.parquet")
    got = {r["model"]: r for r in card_models.retrain_and_promote(spark, scratch_dir).collect()}
    assert got["champion"]["promoted"] and not got["challenger"]["promoted"]
    assert all(r[m] is None for r in got.values() for m in ("recall", "precision", "auc_roc"))


def test_the_latest_mark_counts(spark):
    for path in ("/models/a", "/models/b"):
        mark_production(spark, "marks_test", path)
    assert production_path(spark, "marks_test") == "/models/b"
    with pytest.raises(LookupError):
        production_path(spark, "never_marked")


def test_all_landed_transactions_are_scored(spark, sf01):
    got = ingest.score_landed_files(spark, sf01)
    assert got.columns == ["file_name", "line_no", "day", "Class", "probability", "flag"]
    good = ingest.good_rows(ingest.classify_lines(load_table(spark, sf01, "txn_csv_lines")))
    assert got.count() == good.drop("file_name", "line_no").distinct().count()
    assert got.where("probability is null").count() == 0
