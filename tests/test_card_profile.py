from pathlib import Path

import pytest

from rarewatch.plans import card_profile
from tests.oracle import assert_same, duck_rows

SQL_DIR = Path(card_profile.__file__).parent


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


ORACLE_CHECKED = [
    "class_balance", "add_elapsed_hour", "describe_card_features", "missing_counts_card_txn",
    "hourly_class_balance", "merchant_class_balance", "duplicate_txn_report", "preview_card_rows",
    "class_time_histogram", "class_time_density_histogram", "class_time_density_curve",
    "feature_class_densities", "amount_box_summary", "amount_outliers",
    "feature_correlation_matrix", "label_correlation", "class_separation_ks",
    "merchant_fraud_rank",
]


@pytest.mark.parametrize("name", ["class_balance", "duplicate_txn_report", "amount_box_summary",
                                  "class_separation_ks", "missing_counts_card_txn",
                                  "feature_correlation_matrix"])
def test_card_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(card_profile, name)(spark, odd_dir), odd_dir, sql(name))


def test_build_training_table_drops_weak_features(spark, sf01):
    out = card_profile.build_training_table(spark, sf01, table="card_training_test")
    assert "V13" not in out.columns and "V14" in out.columns
    assert_same(out, sf01, sql("build_training_table"))


def _exact(spark, sf01, name):
    return {tuple(r[:-1]): r[-1] for r in getattr(card_profile, name)(spark, sf01).collect()}


def test_binned_densities_within_tolerance(spark, sf01):
    exact = {}
    for r in card_profile.feature_class_densities(spark, sf01).collect():
        exact[(r["feature"], r["Class"], r["grid_index"])] = (r["x"], r["density"])
    approx = card_profile.feature_class_densities_binned(spark, sf01).collect()
    assert len(approx) == len(exact)
    peak = {}
    for (f, c, _), (_, d) in exact.items():
        peak[(f, c)] = max(peak.get((f, c), 0.0), d)
    for r in approx:
        x, d = exact[(r["feature"], r["Class"], r["grid_index"])]
        assert abs(r["x"] - x) <= 1e-9 * max(1.0, abs(x))
        top = peak[(r["feature"], r["Class"])]
        if d >= 0.001 * top:
            assert abs(r["density"] - d) <= 0.02 * d
        else:
            assert abs(r["density"] - d) <= 0.00002 * top


def test_box_summary_approx_within_rank_tolerance(spark, sf01):
    values = {}
    for cls, amount in duck_rows(sf01, """SELECT "Class", Amount FROM card_txn WHERE "Class" IS NOT NULL
                                          AND Amount IS NOT NULL AND CAST(Amount AS VARCHAR) NOT IN ('nan', '-nan')"""):
        values.setdefault(cls, []).append(amount)
    for r in card_profile.amount_box_summary_approx(spark, sf01).collect():
        v = values[r["Class"]]
        n = len(v)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert sum(x < q for x in v) <= p * n + 0.001 * n
            assert sum(x <= q for x in v) >= p * n - 0.001 * n
        lo, hi = r["q1"] - 1.5 * (r["q3"] - r["q1"]), r["q3"] + 1.5 * (r["q3"] - r["q1"])
        assert r["n_outliers"] == sum(x < lo or x > hi for x in v)


def test_ks_approx_close_to_exact(spark, sf01):
    exact = {r["feature"]: r for r in card_profile.class_separation_ks(spark, sf01).collect()}
    for r in card_profile.class_separation_ks_approx(spark, sf01).collect():
        e = exact[r["feature"]]
        assert abs(r["ks"] - e["ks"]) <= 0.01
        if abs(e["ks"] - 0.15) > 0.01:
            assert r["keep"] == e["keep"]
