from pathlib import Path

import pytest

from rarewatch.plans import bill_profile
from tests.oracle import assert_same

SQL_DIR = Path(bill_profile.__file__).parent


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


ORACLE_CHECKED = [
    "distinct_bill_rows", "select_score_features", "describe_bill_features",
    "missing_counts_bill_snapshot", "bill_feature_correlation", "index_bill_categories",
    "label_balance_by_month",
]


@pytest.mark.parametrize("name", ORACLE_CHECKED)
def test_bill_job_matches_sql(spark, sf01, name):
    assert_same(getattr(bill_profile, name)(spark, sf01), sf01, sql(name))


@pytest.mark.parametrize("name", ["distinct_bill_rows", "index_bill_categories", "label_balance_by_month"])
def test_bill_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(bill_profile, name)(spark, odd_dir), odd_dir, sql(name))
