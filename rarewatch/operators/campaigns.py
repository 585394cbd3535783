"""Frauds that hang together through cards and merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.columns import nan_to_null
from rarewatch.operators.components import connected_components
from rarewatch.operators.small import settled

#: Frauds at one merchant belong together when at most this many seconds lie between them.
WITHIN_SECONDS = 3600


def _links(frauds: DataFrame, within: int) -> DataFrame:
    """Enough links between frauds to connect all that belong together; never all pairs.

    Frauds of a card are tied to its first. A merchant's time is cut into slots
    of ``within`` seconds: frauds of one slot always belong together, those of
    neighbouring slots do if the last of one and the first of the next are close
    enough, and those further apart never do.
    """
    cards = frauds.groupBy("card_id").agg(F.min("txn_id").alias("first_txn"))
    slots = frauds.groupBy("merchant_id", "slot").agg(
        F.min("txn_id").alias("first_txn"), F.min("at").alias("opens"), F.max("at").alias("closes"))
    following = slots.select("merchant_id", (F.col("slot") - 1).alias("slot"), F.col("first_txn").alias("next_txn"),
                             F.col("opens").alias("next_opens"))
    return (frauds.join(cards, "card_id").select("txn_id", "first_txn")
            .union(frauds.join(slots, ["merchant_id", "slot"]).select("txn_id", "first_txn"))
            .union(slots.join(following, ["merchant_id", "slot"])
                   .where(F.col("next_opens") - F.col("closes") <= within).select("next_txn", "first_txn")))


def campaigns(frauds: DataFrame, within: int = WITHIN_SECONDS) -> DataFrame:
    """One row for each group of frauds connected by a shared card or a merchant visited within the hour.

    ``frauds`` has ``txn_id``, ``card_id``, ``merchant_id``, ``at`` (seconds) and
    ``Amount``. Rows equal in ``txn_id`` are copies and count once; rows with a
    NULL or NaN time are left out. ``campaign_id`` is the smallest ``txn_id``;
    ``amount`` skips NULL and NaN and is 0 when nothing is left.
    """
    frauds = settled(frauds.withColumn("at", nan_to_null("at")).where("at is not null").dropDuplicates(["txn_id"])
                     .withColumn("slot", F.floor(F.col("at") / within)))
    found = connected_components(_links(frauds, within)).withColumnRenamed("node", "txn_id")
    return (frauds.join(found, "txn_id", "left")
            .groupBy(F.coalesce("component", "txn_id").alias("campaign_id"))
            .agg(F.count("*").alias("n_frauds"), F.count_distinct("card_id").alias("n_cards"),
                 F.count_distinct("merchant_id").alias("n_merchants"), F.min("at").alias("first_at"),
                 F.max("at").alias("last_at"), F.coalesce(F.sum(nan_to_null("Amount")), F.lit(0.0)).alias("amount")))
