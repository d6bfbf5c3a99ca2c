"""The most frequent pages, searches and users of the web-event stream, from sketches of fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.json import whole_json
from marquee.streaming.io import read_batch_folders, run_until_caught_up, write_batch_folder

#: Values that a sketch follows. Its counts are too high by at most about 3 / TRACKED of all values.
TRACKED = 12_000


def web_values(records: DataFrame) -> DataFrame:
    """Pages, searches and users of all deliveries of web events: ``kind``, ``value``."""
    v = whole_json(F.col("data"))
    members = [("page", "$.page_url"), ("search", "$.query"), ("user", "$.user.user_id")]
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), F.try_variant_get(v, path, "string").alias("value")) for kind, path in members])
    is_event = F.schema_of_variant(v).startswith("OBJECT") & F.try_variant_get(v, "$.event_type", "variant").isNotNull()
    return records.where(is_event).select(F.inline(values)).where("value IS NOT NULL")


def frequent_values(records: DataFrame, log_path: str, checkpoint: str, share: float = 0.005, tracked: int = TRACKED, **run_options) -> DataFrame:
    """Values that make up at least ``share`` of their kind: ``kind``, ``value``, ``occurrences``.

    Each micro-batch leaves one sketch for each kind, which a replay replaces, and sketches of all batches add up.
    No value above ``share`` is missed. Counts can be too high by 3 / ``tracked`` of all values, so a value a little
    below ``share`` can be listed.
    """
    def log(batch: DataFrame, batch_id: int) -> None:
        sketches = web_values(batch).groupBy("kind").agg(F.count("*").alias("n"), F.expr(f"approx_top_k_accumulate(value, {tracked})").alias("sketch"))
        write_batch_folder(sketches, log_path, batch_id)

    run_until_caught_up(records.writeStream.foreachBatch(log), checkpoint, **run_options)
    empty = web_values(records.sparkSession.createDataFrame([], records.schema)).groupBy("kind").agg(
        F.count("*").alias("n"), F.expr(f"approx_top_k_accumulate(value, {tracked})").alias("sketch"))
    total = read_batch_folders(records.sparkSession, log_path, empty.schema).groupBy("kind").agg(
        F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    # No more than 1 / share values can make up that much each; the margin covers counts that are too high.
    listed = total.select("kind", "n", F.expr(f"inline(approx_top_k_estimate(sketch, {int(1.5 / share)}))"))
    return listed.where(F.col("count") >= share * F.col("n")).select("kind", F.col("item").alias("value"), F.col("count").alias("occurrences"))
