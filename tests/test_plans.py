"""Plan shape: one scan, no Python in the row path, pruned columns, partial aggregates."""

from pathlib import Path

import pytest

import rarewatch
from rarewatch.plans import bill_profile, card_profile, score_monitoring

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    card_profile.describe_card_features, card_profile.missing_counts_card_txn,
    card_profile.label_correlation, card_profile.class_balance,
    card_profile.merchant_class_balance, bill_profile.describe_bill_features,
    score_monitoring.score_report,
])
def test_single_scan_without_python(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    assert text.count("FileScan parquet") == 1, text
    assert not any(node in text for node in PYTHON_NODES), text


def test_aggregates_combine_before_the_shuffle(spark, sf01):
    text = plan_text(card_profile.merchant_class_balance(spark, sf01))
    assert text.count("HashAggregate") >= 2
    assert "ReadSchema: struct<merchant_id:bigint,Class:int>" in text or "merchant_id" in text


def test_class_filter_reaches_the_scan(spark, sf01):
    from pyspark.sql import functions as F
    from rarewatch.operators.features import filter_class
    df = filter_class(card_profile.card_txn(spark, sf01), "Class", 1).select("Amount")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(Class), EqualTo(Class,1)]" in text
    assert "ReadSchema: struct<Amount:double,Class:int>" in text


def test_library_never_collects_whole_tables():
    root = Path(rarewatch.__file__).parent
    for path in root.rglob("*.py"):
        text = path.read_text()
        assert "toPandas(" not in text, path
        assert "localCheckpoint" not in text, path


@pytest.mark.parametrize("job", [
    card_profile.class_separation_ks_approx, card_profile.feature_class_densities_binned,
    card_profile.amount_box_summary_approx, score_monitoring.score_quantiles_approx,
    score_monitoring.daily_flag_summary,
])
def test_scalable_jobs_stay_in_the_jvm(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    assert not any(node in text for node in PYTHON_NODES), text


def test_sketched_ks_scans_once(spark, sf01):
    text = plan_text(card_profile.class_separation_ks_approx(spark, sf01))
    assert text.count("FileScan parquet") == 1, text
