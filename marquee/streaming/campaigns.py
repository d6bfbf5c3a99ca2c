"""Which campaigns bring revenue: web purchases credited to the buyer's last campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.timefmt import utc_date
from marquee.streaming.aggregates import first_web_events, pick_delivery
from marquee.streaming.io import read_batch_folders, run_until_caught_up, write_batch_folder
from marquee.streaming.records import TYPED_RECORDS_CTE


def credit_purchases(events: DataFrame) -> DataFrame:
    """Each purchase with the ``campaign`` of its user's latest event that has one, up to the purchase.

    Ties go to the greatest sequence number. Events are searched by user and day, and one row per user
    and day carries the last campaign over to later days, so the events of a busy user are spread over
    many tasks. Purchases without a user or time have no campaign.
    """
    campaign = F.col("utm")["campaign"]
    touch = F.when(campaign.isNotNull(), F.struct("event_time", "sequence_number", campaign.alias("campaign")))
    events = events.select("event_type", "event_time", "user_id", "order_total", utc_date(F.col("event_time")).alias("day"), touch.alias("touch"))
    known = F.col("user_id").isNotNull() & F.col("day").isNotNull()
    placed = events.where(known)
    so_far = Window.partitionBy("user_id", "day").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = placed.groupBy("user_id", "day").agg(F.max("touch").alias("last")).select("user_id", "day", F.max("last").over(before).alias("earlier"))
    purchase = F.col("event_type") == "purchase"
    credited = (placed.withColumn("same_day", F.max("touch").over(so_far)).where(purchase).join(days, ["user_id", "day"])
                .select(F.coalesce("same_day", "earlier")["campaign"].alias("campaign"), "user_id", "order_total"))
    return credited.unionByName(events.where(purchase & ~known).select(F.lit(None).cast("string").alias("campaign"), "user_id", "order_total"))


def revenue_by_campaign(records: DataFrame, log_path: str, checkpoint: str, **run_options) -> DataFrame:
    """Purchases, buyers and revenue per campaign; a record delivered more than once counts once.

    Each micro-batch logs its web events; the result picks the earliest delivery of each from the whole log.
    """
    def log(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(first_web_events(batch), log_path, batch_id)

    run_until_caught_up(records.writeStream.foreachBatch(log), checkpoint, **run_options)
    logged = read_batch_folders(records.sparkSession, log_path, first_web_events(records).schema)
    events = pick_delivery(logged, ["shard_id", "sequence_number"], F.min_by, ["arrived_at", "data", "partition_key"])
    return credit_purchases(events).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"),
        F.sum(F.coalesce("order_total", F.lit(0.0))).alias("revenue"))


REVENUE_BY_CAMPAIGN_SQL = TYPED_RECORDS_CTE + """
, events AS (
  SELECT shard_id || ':' || sequence_number AS id, sequence_number, event_type, event_time, user_id, campaign, order_total AS total FROM web),
credited AS (
  SELECT p.user_id, p.total, t.campaign,
         row_number() OVER (PARTITION BY p.id ORDER BY t.event_time DESC NULLS LAST, t.sequence_number DESC) AS rn
  FROM events p LEFT JOIN events t
    ON t.user_id = p.user_id AND t.campaign IS NOT NULL AND t.event_time <= p.event_time
  WHERE p.event_type = 'purchase')
SELECT campaign, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(coalesce(total, 0)) AS revenue
FROM credited WHERE rn = 1 GROUP BY campaign
"""
