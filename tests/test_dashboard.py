"""Hourly totals of the live feed: late rows, repeats, restarts and repeated batches, on a made-up feed."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from rarewatch.streaming import dashboard, feed

COLUMNS = "txn_id long, event_ts timestamp_ntz, arrival_ts timestamp_ntz, Amount double, probability double"
START = dt.datetime(2026, 12, 1)


def arrivals():
    """Transactions of ten days in order of arrival; every tenth is three days late, every seventh sent again."""
    rows = []
    for i in range(600):
        event = START + dt.timedelta(minutes=24 * i)
        arrival = event + (dt.timedelta(days=3) if i % 10 == 0 else dt.timedelta(seconds=5))
        rows.append((i, event, arrival, None if i % 50 == 3 else float(i), None if i % 20 == 1 else (i % 30) / 29))
        if i % 7 == 0:
            rows.append((i, event, arrival + dt.timedelta(days=i % 4), float(i) + 1000, 1.0))
    return sorted(rows, key=lambda r: r[2])


def expected(rows):
    first, hours = {}, {}
    for r in rows:
        first.setdefault(r[0], r)
    for _, event, _, amount, p in first.values():
        total = hours.setdefault(event.replace(minute=0, second=0), [0, 0, 0, 0.0, 0.0])
        flagged = p is not None and p >= 0.9
        for i, add in enumerate((1, p is None, flagged, amount or 0.0, (amount or 0.0) * flagged)):
            total[i] += add
    return {hour: tuple(total) for hour, total in hours.items()}


def test_totals_survive_restarts_late_rows_and_repeats(spark, scratch_dir):
    rows = arrivals()
    landing, table, checkpoint = (os.path.join(scratch_dir, d) for d in ("landing", "table", "checkpoint"))
    schema = spark.createDataFrame([], COLUMNS).schema

    def run(part, name):
        path = os.path.join(landing, name)
        spark.createDataFrame(part, COLUMNS).coalesce(1).write.parquet(path)
        os.utime(path, (time.time(), time.time()))
        stream = feed.read_feed(spark, f"{landing}/*", schema)
        feed.run_to_end(dashboard.keep_hourly_totals(stream, table, checkpoint))
        return {r[0]: tuple(r)[1:] for r in dashboard.read_totals(spark, table).collect()}

    third = len(rows) // 3
    for end, start in ((third, 0), (2 * third, third), (len(rows), 2 * third)):
        got = run(rows[start:end], f"part-{end:04d}")
        want = expected(rows[:end])
        assert got.keys() == want.keys()
        assert all(got[hour] == pytest.approx(want[hour]) for hour in want)
    # Starting again without new files changes nothing.
    stream = feed.read_feed(spark, f"{landing}/*", schema)
    feed.run_to_end(dashboard.keep_hourly_totals(stream, table, checkpoint))
    assert dashboard.read_totals(spark, table).agg(F.sum("n")).first()[0] == 600


def test_a_repeated_batch_is_not_counted_again(spark, scratch_dir):
    batch = spark.createDataFrame([(START, 1, 0, 1, 5.0, 5.0), (START + dt.timedelta(days=1), 2, 0, 0, 1.0, 0.0)],
                                  "hour_start timestamp_ntz, n long, n_unscored long, n_flagged long, "
                                  "amount double, amount_flagged double")
    path = os.path.join(scratch_dir, "totals")
    dashboard.create_totals(spark, path)
    # As after a failure in the middle of batch 1: one of its days is written, the other is not.
    dashboard.add_to_totals(batch, 0, path)
    dashboard.add_to_totals(batch.limit(1), 1, path)
    dashboard.add_to_totals(batch, 1, path)
    assert sorted(r["n"] for r in dashboard.read_totals(spark, path).collect()) == [2, 4]
