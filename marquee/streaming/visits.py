"""Visits and purchases of web users, followed over the event stream with state that is let go in time.

An event counts only if it arrives within ``LATENESS`` of its own time. So once the stream has reached some
arrival time, nothing older than that less ``LATENESS`` can still come, and what depends on older events only
is finished: it moves from the state to the results. Batches come in the order of arrival; inside a batch any
order will do. A trigger has to take whole batches of the silver stream, as it does without a cap on files.
State is a small table in two slots that take turns, so a replayed batch finds the state that it started from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.timefmt import utc_hour
from marquee.session import path_exists
from marquee.streaming.aggregates import pick_delivery
from marquee.streaming.io import read_batch_folders, run_until_caught_up, write_batch_folder
from marquee.streaming.records import TYPED_RECORDS_CTE, web_events

LATENESS = "INTERVAL 24 HOURS"
PAUSE = "INTERVAL 30 MINUTES"
PATIENCE = "INTERVAL 24 HOURS"

VISIT_SCHEMA = ("user_id bigint, visit_start timestamp, visit_end timestamp, events bigint, purchases bigint, "
                "entry struct<at:timestamp,shard:string,number:string,page:string>, exit struct<at:timestamp,shard:string,number:string,page:string>")
CART_SCHEMA = "user_id bigint, at timestamp, shard_id string, sequence_number string, purchase_time timestamp"


def timely_web_events(records: DataFrame) -> DataFrame:
    """Web events with a user and a time that arrived in time, each record in its earliest such delivery."""
    events = web_events(records).where(F.col("user_id").isNotNull() & (F.col("arrived_at") <= F.col("event_time") + F.expr(LATENESS)))
    return pick_delivery(events, ["shard_id", "sequence_number"], F.min_by, ["arrived_at", "data", "partition_key"])


def follow(events: DataFrame, step: Callable[[DataFrame, DataFrame, Column], tuple[DataFrame, Column]], schema: str, base: str, checkpoint: str,
           **run_options) -> DataFrame:
    """Run ``step`` over the micro-batches of ``events`` with state; return finished and unfinished rows.

    ``step`` takes the new events, the state and the time before which nothing new can come. It returns the
    rows of results and state together, and the condition under which a row is finished.
    """
    spark = events.sparkSession
    slots = [f"{base}/state/slot={i}" for i in (0, 1)]

    def state(number: int) -> DataFrame:
        path = slots[number % 2]
        return spark.read.schema(f"{schema}, reached timestamp").parquet(path) if number >= 0 and path_exists(spark, path) else spark.createDataFrame([], f"{schema}, reached timestamp")

    def advance(batch: DataFrame, batch_id: int) -> None:
        before = state(batch_id - 1)
        times = [t for t in (before.agg(F.max("reached")).first()[0], batch.agg(F.max("arrived_at")).first()[0]) if t]
        reached = F.lit(max(times, default=None)).cast("timestamp")
        rows, finished = step(batch.where("fresh"), before.where("user_id IS NOT NULL").drop("reached"), reached - F.expr(LATENESS))
        rows = rows.withColumn("finished", F.coalesce(finished, F.lit(False))).persist()
        try:
            write_batch_folder(rows.where("finished").drop("finished"), f"{base}/finished", batch_id)
            # A row without a user keeps the time that the stream has reached.
            clock = spark.range(1).select(reached.alias("reached"))
            rows.where("NOT finished").drop("finished").unionByName(clock, allowMissingColumns=True).write.mode("overwrite").parquet(slots[batch_id % 2])
            write_batch_folder(spark.range(1).select(F.lit(batch_id).alias("last")), f"{base}/progress", 0)
        finally:
            rows.unpersist()

    run_until_caught_up(events.writeStream.foreachBatch(advance), checkpoint, **run_options)
    done = read_batch_folders(spark, f"{base}/finished", schema)
    last = read_batch_folders(spark, f"{base}/progress", "last int").first()
    return done.unionByName(state(last["last"]).where("user_id IS NOT NULL").drop("reached")) if last else done


# ------------------------------------------------------------------ visits


def merge_visits(parts: DataFrame) -> DataFrame:
    """Join parts of visits with no longer pause between them than ``PAUSE``.

    Parts that begin in the same hour are joined first, so a user with very many events is spread over tasks.
    """
    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("visit_start", "visit_end")
        so_far = F.max("visit_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.coalesce(F.col("visit_start") > so_far + F.expr(PAUSE), F.lit(True)).cast("int")
        numbered = rows.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*keys, "visit").agg(
            F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"), F.min("entry").alias("entry"), F.max("exit").alias("exit")).drop("visit")

    return joined(joined(parts.withColumn("hour", utc_hour(F.col("visit_start"))), "user_id", "hour").drop("hour"), "user_id")


def web_visits(events: DataFrame, base: str, checkpoint: str, **run_options) -> DataFrame:
    """Each user's visits: a visit ends when the user's next event is more than 30 minutes later.

    ``events`` is a silver stream of :func:`timely_web_events`. A late event can join two visits that are still in
    the state; a visit is finished when no event can come that would touch it.
    """
    def step(new: DataFrame, visits: DataFrame, oldest: Column) -> tuple[DataFrame, Column]:
        place = F.struct(F.col("event_time").alias("at"), F.col("shard_id").alias("shard"), F.col("sequence_number").alias("number"), F.col("page_url").alias("page"))
        single = new.select("user_id", F.col("event_time").alias("visit_start"), F.col("event_time").alias("visit_end"), F.lit(1).cast("bigint").alias("events"),
                            (F.col("event_type") == "purchase").cast("bigint").alias("purchases"), place.alias("entry"), place.alias("exit"))
        return merge_visits(single.unionByName(visits)), F.col("visit_end") + F.expr(PAUSE) < oldest

    return follow(events, step, VISIT_SCHEMA, base, checkpoint, **run_options).select(
        "user_id", "visit_start", "visit_end", "events", "purchases", F.col("entry.page").alias("entry_page"), F.col("exit.page").alias("exit_page"))


# ------------------------------------------------------------------- carts


def next_purchases(rows: DataFrame) -> DataFrame:
    """``rows`` with ``next``: the time of the user's first purchase that is not before ``at``.

    Rows without a ``sequence_number`` are the purchases. Rows are searched by user and hour, and one row for each
    user and hour carries the next purchase back to earlier hours, so a busy user is spread over tasks.
    """
    bought = F.when(F.col("sequence_number").isNull(), F.col("at"))
    rows = rows.withColumn("hour", utc_hour(F.col("at"))).withColumn("bought", bought)
    same = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    after = Window.partitionBy("user_id").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = rows.groupBy("user_id", "hour").agg(F.min("bought").alias("first")).select("user_id", "hour", F.min("first").over(after).alias("later"))
    return (rows.withColumn("soon", F.min("bought").over(same)).join(hours, ["user_id", "hour"])
            .withColumn("next", F.coalesce("soon", "later")).drop("hour", "bought", "soon", "later"))


def cart_purchases(events: DataFrame, base: str, checkpoint: str, **run_options) -> DataFrame:
    """Each cart addition with the same user's next purchase within 24 hours, NULL if there is none.

    ``events`` is a silver stream of :func:`timely_web_events`. A cart is finished when no purchase can come that would
    answer it earlier, and a purchase is let go when no cart can come before it.
    """
    def step(new: DataFrame, held: DataFrame, oldest: Column) -> tuple[DataFrame, Column]:
        none = F.lit(None).cast("string")
        carts = new.where("event_type = 'add_to_cart'").select("user_id", F.col("event_time").alias("at"), "shard_id", "sequence_number", F.lit(None).cast("timestamp").alias("purchase_time"))
        purchases = new.where("event_type = 'purchase'").select("user_id", F.col("event_time").alias("at"), none.alias("shard_id"), none.alias("sequence_number"), F.lit(None).cast("timestamp").alias("purchase_time"))
        rows = next_purchases(held.unionByName(carts).unionByName(purchases.distinct()))
        in_time = F.when(F.col("next") <= F.col("at") + F.expr(PATIENCE), F.col("next"))
        is_cart = F.col("sequence_number").isNotNull()
        answered = rows.withColumn("purchase_time", F.when(is_cart, F.least("purchase_time", in_time))).drop("next")
        return answered, F.when(is_cart, F.coalesce("purchase_time", F.col("at") + F.expr(PATIENCE)) < oldest).otherwise(F.col("at") < oldest)

    return (follow(events, step, CART_SCHEMA, base, checkpoint, **run_options).where("sequence_number IS NOT NULL")
            .select("shard_id", "sequence_number", "user_id", F.col("at").alias("cart_time"), "purchase_time"))


# ------------------------------------------------- DuckDB statements

TIMELY_EVENTS_CTE = TYPED_RECORDS_CTE + """
, timely AS (
  SELECT *, row_number() OVER (PARTITION BY shard_id, sequence_number ORDER BY arrived_at, data, partition_key) AS place
  FROM web_deliveries WHERE user_id IS NOT NULL AND arrived_at <= event_time + INTERVAL 24 HOUR),
counted AS (SELECT * FROM timely WHERE place = 1)
"""

WEB_VISITS_SQL = TIMELY_EVENTS_CTE + """
, marked AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true) AS begins
  FROM counted WINDOW w AS (PARTITION BY user_id ORDER BY event_time, shard_id, sequence_number)),
numbered AS (
  SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY event_time, shard_id, sequence_number) AS visit FROM marked)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events, count_if(event_type = 'purchase') AS purchases,
       first(page_url ORDER BY event_time, shard_id, sequence_number) AS entry_page,
       last(page_url ORDER BY event_time, shard_id, sequence_number) AS exit_page
FROM numbered GROUP BY user_id, visit
"""

CART_PURCHASES_SQL = TIMELY_EVENTS_CTE + """
SELECT c.shard_id, c.sequence_number, c.user_id, c.event_time AS cart_time, min(p.event_time) AS purchase_time
FROM counted c LEFT JOIN counted p
  ON p.user_id = c.user_id AND p.event_type = 'purchase' AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
WHERE c.event_type = 'add_to_cart' GROUP BY ALL
"""
