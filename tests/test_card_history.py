"""Card histories against SQL that compares a card's rows with each other, and on made-up cards."""

from pathlib import Path

import pytest

from rarewatch.operators import card_history
from rarewatch.plans import card_history as jobs
from rarewatch.plans import score_monitoring
from tests.oracle import assert_same

SQL_DIR = Path(jobs.__file__).parent


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [jobs.card_velocity_features, jobs.common_purchase_points, jobs.card_txn_daily_drift,
                                 score_monitoring.daily_fraud_leads])
def test_job_matches_its_sql(spark, data_root, job, scale):
    assert_same(job(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}",
                (SQL_DIR / f"{job.__name__}.sql").read_text())


def activity(spark, rows):
    df = spark.createDataFrame(rows, "txn_id long, card_id long, merchant_id long, Time double, Amount double")
    return {r["txn_id"]: tuple(r)[1:] for r in card_history.recent_activity(df).collect()}


def test_windows_end_exactly_after_an_hour_and_a_day(spark):
    day = 86400.0
    got = activity(spark, [(1, 5, 1, 10.0, 1.0), (2, 5, 1, 10.0, 2.0), (2, 5, 1, 10.0, 2.0), (3, 5, 2, 3610.0, 4.0),
                           (4, 5, 1, 3611.0, None), (5, 5, 1, day + 10, 8.0), (6, 5, 3, day + 11, float("nan")),
                           (7, 5, 1, 5 * day, 1.0), (8, 5, 9, None, 1.0), (9, 6, 1, 20.0, 1.0)])
    assert got == {
        1: (0, 0, 0.0, None, True), 2: (0, 0, 0.0, None, True), 3: (2, 2, 3.0, 3600.0, True),
        4: (1, 3, 7.0, 1.0, False), 5: (0, 4, 7.0, day - 3601, False), 6: (1, 3, 12.0, 1.0, True),
        7: (0, 0, 0.0, 4 * day - 11, False), 8: (None,) * 5, 9: (0, 0, 0.0, None, True)}


def test_a_busy_card_equals_brute_force(spark):
    rows = [(i, 1 if i % 3 else i, i % 7, float(i * 131 % 400_000), float(i % 50)) for i in range(3000)]
    got = activity(spark, rows)
    for txn, card, merchant, time, _ in rows[::97]:
        before = [r for r in rows if r[1] == card and r[3] < time]
        day = [r for r in before if r[3] >= time - 86400]
        assert got[txn] == (sum(r[3] >= time - 3600 for r in before), len(day), sum(r[4] for r in day),
                            time - max(r[3] for r in before) if before else None,
                            all(r[2] != merchant for r in before))


def test_purchase_points_of_the_worked_example(spark):
    rows = [(1, 1, 10.0, 0), (1, 2, 20.0, 0), (1, 2, 30.0, 1), (2, 1, 5.0, 0), (2, 3, 5.0, 1), (3, 1, 1.0, 0),
            (3, 1, 2.0, 1), (4, 1, 1.0, 0), (4, 2, 9.0, 1), (4, 1, 10.0, 1), (5, 1, float("nan"), 0), (5, 4, 1.0, None)]
    df = spark.createDataFrame(rows, "card_id long, merchant_id long, Time double, Class int")
    got = {r["merchant_id"]: tuple(r)[1:] for r in card_history.purchase_points(df).collect()}
    assert got == {1: (4, 2, 0.5), 2: (1, 0, 0.0)}
