import datetime as dt

import pytest
from pyspark.sql import functions as F

from rarewatch.operators import scoring
from rarewatch.plans import bill_scoring
from rarewatch.plans.schema import BILL_FEATURES, BILL_KEYS
from rarewatch.sources.tables import publish_daily

DAILY_COLUMNS = [*BILL_KEYS, *BILL_FEATURES, "probabilidade", "flag", "data_geracao", "run_date"]


def test_saved_model_scores_identically(spark, sf01):
    rows = bill_scoring.bill_rows(spark, sf01)
    model = bill_scoring.fit_bill_model(rows)
    path = scoring.save_model(model, f"{spark.conf.get('spark.checkpoint.dir')}/bill-model-test", BILL_FEATURES)
    again = scoring.load_model(path)
    a = {tuple(r[:4]): r[4] for r in scoring.score_table(rows, model, BILL_FEATURES)
         .select(*BILL_KEYS, "probability").collect()}
    b = {tuple(r[:4]): r[4] for r in scoring.score_table(rows, again, BILL_FEATURES)
         .select(*BILL_KEYS, "probability").collect()}
    assert a == b
    assert all(0.0 <= p <= 1.0 for p in a.values())
    with pytest.raises(ValueError):
        scoring.score_table(rows.drop("risco"), again, BILL_FEATURES)


def test_fit_bill_scoring_model_output(spark, sf01):
    out = bill_scoring.fit_bill_scoring_model(spark, sf01)
    assert out.columns == [*BILL_KEYS, "fraude", "probability"]
    assert out.where(F.col("ano_mes_ref") != 202610).count() == 0


def test_daily_job_publishes_one_row_per_distinct_bill(spark, sf01):
    run_ts = dt.datetime(2026, 12, 3, 7, 30)
    out = bill_scoring.score_daily_bills(spark, sf01, run_ts=run_ts, table="bill_scores_daily_test")
    assert out.columns == DAILY_COLUMNS
    distinct = spark.read.parquet(f"{sf01}/bill_snapshot.parquet").distinct().count()
    rows = out.collect()
    assert len(rows) == distinct
    assert {r["run_date"] for r in rows} == {run_ts.date()}
    assert {r["data_geracao"] for r in rows} == {run_ts}
    for r in rows:
        assert 0.0 <= r["probabilidade"] <= 1.0
        assert r["flag"] == (1 if r["probabilidade"] >= 0.9 else 0)
    # A rerun of the same day replaces it instead of adding rows.
    again = bill_scoring.score_daily_bills(spark, sf01, run_ts=run_ts, table="bill_scores_daily_test")
    assert again.count() == distinct


def test_publish_replaces_only_its_day(spark, scratch_dir):
    table = "publish_days_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    schema = "k int, v double"
    d1, d2 = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
    assert publish_daily(spark.createDataFrame([(1, 0.1), (2, 0.2)], schema), table, d1,
                         path=f"{scratch_dir}/t") == 2
    assert publish_daily(spark.createDataFrame([(3, 0.3), (4, 0.4), (5, 0.5)], schema), table, d2) == 3
    assert publish_daily(spark.createDataFrame([(6, 0.6)], schema), table, d2) == 1
    counts = {r["run_date"]: r["count"] for r in spark.read.table(table).groupBy("run_date").count().collect()}
    assert counts == {d1: 2, d2: 1}


def test_publish_skips_empty_input(spark, scratch_dir):
    table = "publish_empty_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    empty = spark.createDataFrame([], "k int, v double")
    assert publish_daily(empty, table, dt.date(2026, 12, 1), path=f"{scratch_dir}/e") == 0
    assert not spark.catalog.tableExists(table)


def test_bill_model_ranks_frauds_first(spark, data_root):
    rows = bill_scoring.fit_bill_scoring_model(spark, f"{data_root}/sf0.1").collect()
    pos = [r["probability"] for r in rows if r["fraude"] == 1]
    neg = [r["probability"] for r in rows if r["fraude"] == 0]
    assert pos and neg
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.70


def test_backtest_ignores_later_months(spark, sf01, scratch_dir):
    rows = spark.read.parquet(f"{sf01}/bill_snapshot.parquet").where("ano_mes_ref <= 202604")
    changed = rows.withColumn("vlr_fatura", F.when(F.col("ano_mes_ref") == 202604, -9.0).otherwise(F.col("vlr_fatura")))
    reports = []
    for name, df in (("first", rows), ("changed", changed)):
        df.write.parquet(f"{scratch_dir}/{name}/bill_snapshot.parquet")
        report = bill_scoring.walk_forward_bill_backtest(spark, f"{scratch_dir}/{name}").orderBy("ano_mes_ref").collect()
        reports.append(report)
    known = rows.distinct().where("fraude in (0, 1)").groupBy("ano_mes_ref").count().orderBy("ano_mes_ref").collect()
    counts = [r["count"] for r in known]
    assert [(r["n_train"], r["n"]) for r in reports[0]] == [(sum(counts[:i]), counts[i]) for i in range(1, len(counts))]
    assert [r["auc_roc"] for r in reports[0][:2]] == pytest.approx([r["auc_roc"] for r in reports[1][:2]])


def test_backtest_of_months_without_fraud(spark, sf01, scratch_dir):
    rows = spark.read.parquet(f"{sf01}/bill_snapshot.parquet").where("ano_mes_ref <= 202603 and fraude = 0")
    rows.write.parquet(f"{scratch_dir}/bill_snapshot.parquet")
    assert [r["auc_roc"] for r in bill_scoring.walk_forward_bill_backtest(spark, scratch_dir).collect()] == [None, None]
