from pathlib import Path

import pytest

from rarewatch.plans import score_monitoring
from tests.oracle import assert_same, duck_rows

SQL_DIR = Path(score_monitoring.__file__).parent


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


ORACLE_CHECKED = [
    "score_bands", "flag_scores", "score_frequency", "score_report", "daily_score_report",
    "daily_flag_summary", "rerun_audit", "score_histogram_by_day", "publish_daily_scores",
    "recall_at_threshold", "classification_metrics", "model_version_leaderboard",
    "ranking_metrics", "attach_bill_features", "score_drift_by_day",
]


@pytest.mark.parametrize("name", ORACLE_CHECKED)
def test_score_job_matches_sql(spark, sf01, name):
    assert_same(getattr(score_monitoring, name)(spark, sf01), sf01, sql(name))


@pytest.mark.parametrize("name", ["daily_flag_summary", "rerun_audit", "ranking_metrics",
                                  "attach_bill_features", "score_report"])
def test_score_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(score_monitoring, name)(spark, odd_dir), odd_dir, sql(name))


def test_score_quantiles_within_rank_tolerance(spark, sf01):
    got = {r["run_date"]: r for r in score_monitoring.score_quantiles_approx(spark, sf01).collect()}
    pub = duck_rows(sf01, """
        WITH latest AS (SELECT CAST(data_geracao AS DATE) d, max(data_geracao) ts FROM score_runs GROUP BY 1)
        SELECT l.d, s.probabilidade FROM score_runs s JOIN latest l ON s.data_geracao = l.ts
        WHERE s.probabilidade IS NOT NULL AND NOT isnan(s.probabilidade)""")
    by_day: dict = {}
    for d, p in pub:
        by_day.setdefault(d, []).append(p)
    for d, values in by_day.items():
        row = got[d]
        n = len(values)
        assert row["n"] == n
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = row[name]
            assert sum(x < v for x in values) <= p * n + 0.01 * n
            assert sum(x <= v for x in values) >= p * n - 0.01 * n
