"""What a card did before: recent activity, and visits that preceded a fraud.

A card may hold a large share of all rows. Its transactions are first folded to
one row for each second, and its time is cut into slices of a day that are
worked on apart, so no task depends on how busy a single card is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions.columns import nan_to_null, ratio

HOUR, DAY = 3600.0, 86_400.0


def _activity(seconds: DataFrame) -> DataFrame:
    """Counts and amounts before each second of each card, from running totals.

    Every second adds its transactions at its own time and takes them out again
    an hour and a day later. A slice sees the events of its own day and of the
    day before, which is as far back as the totals reach.
    """
    none, no_amount = F.lit(0).cast("long"), F.lit(0.0)

    def event(after: float, last: int, hour, day, amounts, amount):
        return F.struct((F.col("Time") + after).alias("at"), F.lit(last).alias("turn"), hour.alias("d_1h"),
                        day.alias("d_24h"), amounts.alias("d_amounts"), amount.alias("d_amount"),
                        F.when(F.lit(last == 1), F.col("Time")).alias("seen"))

    n, amounts, amount = F.col("n"), F.col("n_amounts"), F.col("amount")
    changes = F.array(event(0.0, 1, n, n, amounts, amount), event(HOUR, 2, -n, none, none, no_amount),
                      event(DAY, 2, none, -n, -amounts, -amount))
    asked = F.array(event(0.0, 0, none, none, none, no_amount))
    day = F.floor(F.col("Time") / DAY)
    events = (seconds.select("card_id", F.explode(F.array(
        F.struct(day.alias("slice"), F.concat(asked, changes).alias("events")),
        F.struct((day + 1).alias("slice"), changes.alias("events")))).alias("s"))
        .select("card_id", "s.slice", F.explode("s.events").alias("e")).select("card_id", "slice", "e.*"))
    # At the same time questions come first: transactions of that second are not earlier, and those
    # exactly an hour or a day old still count.
    before = (Window.partitionBy("card_id", "slice").orderBy("at", "turn")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = events.select(
        "card_id", "slice", F.col("at").alias("Time"), "turn", F.sum("d_1h").over(before).alias("n_1h"),
        F.sum("d_24h").over(before).alias("n_24h"), F.max("seen").over(before).alias("last"),
        F.when(F.sum("d_amounts").over(before) > 0, F.sum("d_amount").over(before)).otherwise(0.0).alias("amount_24h"))
    return totals.where("turn = 0").drop("turn")


def recent_activity(txns: DataFrame) -> DataFrame:
    """Each transaction with its card's activity before it.

    Rows equal in ``txn_id`` are copies and count once. Earlier transactions are
    those of the same card with a strictly smaller ``Time``. Returns ``txn_id``,
    their number within an hour and a day (``n_1h``, ``n_24h``), the day's
    ``amount_24h`` without NULL and NaN, ``secs_since_last`` (NULL for a card's
    first) and ``new_merchant`` (the card was never there before). Without a
    time, everything but ``txn_id`` is NULL and the row is earlier than none.
    """
    txns = (txns.select("txn_id", "card_id", "merchant_id", nan_to_null("Time").alias("Time"),
                        nan_to_null("Amount").alias("Amount")).dropDuplicates(["txn_id"]))
    seconds = txns.where("Time is not null").groupBy("card_id", "Time").agg(
        F.count("*").alias("n"), F.count("Amount").alias("n_amounts"),
        F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("amount"))
    # The last purchase may lie further back than a slice sees: each card's slices pass it on, one row a day.
    by_day = Window.partitionBy("card_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (seconds.groupBy("card_id", F.floor(F.col("Time") / DAY).alias("slice"))
               .agg(F.max("Time").alias("latest"))
               .select("card_id", "slice", F.max("latest").over(by_day).alias("carried")))
    activity = _activity(seconds).join(carried, ["card_id", "slice"]).drop("slice")
    first_visits = txns.groupBy("card_id", "merchant_id").agg(F.min("Time").alias("first_visit"))
    return (txns.join(activity, ["card_id", "Time"], "left").join(first_visits, ["card_id", "merchant_id"], "left")
            .select("txn_id", "n_1h", "n_24h", "amount_24h",
                    (F.col("Time") - F.coalesce("last", "carried")).alias("secs_since_last"),
                    (F.col("Time") == F.col("first_visit")).alias("new_merchant")))


def purchase_points(txns: DataFrame, label: str = "Class") -> DataFrame:
    """Per merchant, how many of its cards had a fraud elsewhere after their first visit.

    A card's frauds are summed up by the latest one and the latest one at
    another merchant than that. One of the two answers for every merchant
    whether a later fraud happened elsewhere, so a card's rows never meet each
    other. Returns ``merchant_id``, ``n_cards``, ``n_victims``, ``victim_share``.
    """
    visits = (txns.where(F.col(label).isin(0, 1)).withColumn("Time", nan_to_null("Time")).where("Time is not null")
              .groupBy("card_id", "merchant_id")
              .agg(F.min(F.when(F.col(label) == 0, F.col("Time"))).alias("first_visit"),
                   F.max(F.when(F.col(label) == 1, F.col("Time"))).alias("last_fraud")))
    frauds = visits.where("last_fraud is not null").select("card_id", "merchant_id", "last_fraud")
    latest = frauds.groupBy("card_id").agg(F.max(F.struct("last_fraud", "merchant_id")).alias("latest"))
    victims = (frauds.join(latest, "card_id").groupBy("card_id").agg(
        F.first("latest").alias("latest"),
        F.max(F.when(F.col("merchant_id") != F.col("latest.merchant_id"), F.col("last_fraud"))).alias("elsewhere")))
    fraud_elsewhere = F.when(F.col("merchant_id") != F.col("latest.merchant_id"),
                             F.col("latest.last_fraud")).otherwise(F.col("elsewhere"))
    counts = (visits.where("first_visit is not null").join(victims, "card_id", "left").groupBy("merchant_id")
              .agg(F.count("*").alias("n_cards"), F.count_if(fraud_elsewhere > F.col("first_visit")).alias("n_victims")))
    return counts.withColumn("victim_share", ratio(F.col("n_victims"), F.col("n_cards")))
