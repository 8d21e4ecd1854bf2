"""Items put in a cart without a purchase by the same user in the next 24 hours, found while the events stream in.

Every micro-batch stores its carts and, per user and hour, its first and last purchase. It then judges the carts whose
deadline the watermark has just passed. So a micro-batch reads one day of carts and purchases, and a user with very many
events brings at most 25 rows of purchases to any cart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pipekit.functions import canonical_event_type
from pipekit.session import table_path, work_dir
from pipekit.sources.messages import parse_json_value
from pipekit.streaming.redeliveries import first_deliveries, user_events
from pipekit.streaming.sources import read_batches, stream_parquet

TIME_TO_PURCHASE = dt.timedelta(hours=24)
WATERMARK_DELAY = dt.timedelta(minutes=2)
# Purchases stay known for this long after the watermark has passed the deadlines they can meet, for carts that arrive late.
LATE_CARTS = dt.timedelta(days=2)
REDELIVERY_MEMORY = dt.timedelta(days=30)
CARTS = "event_id string, user_id string, cart_time timestamp, page string"
PURCHASES = "user_id string, hour timestamp, first timestamp, last timestamp"
# A row, with times in microseconds, for each micro-batch whose carts or purchases are still needed; each one writes the list anew.
PROGRESS = "batch_id long, latest_event long, last_cart long, last_purchase long"
_LONG_AGO = -2**55


def _micros(period: dt.timedelta) -> int:
    return period // dt.timedelta(microseconds=1)


def unpurchased(carts: DataFrame, purchases: DataFrame) -> DataFrame:
    """``carts`` that no purchase follows in time; ``purchases`` has the first and last one of each user and whole hour.

    An hour that begins after the cart and ends before its deadline counts with any purchase, and in the two hours at the
    ends the last and the first purchase decide, so the hours give the same answer as all purchases would.
    """
    c, p = carts.alias("c"), purchases.alias("p")
    in_time = (F.col("p.last") > F.col("c.cart_time")) & (F.col("p.first") <= F.col("c.cart_time") + F.lit(TIME_TO_PURCHASE))
    return c.join(p, (F.col("c.user_id") == F.col("p.user_id")) & in_time, "left_anti")


def judge_carts(spark: SparkSession, base: str):
    """A ``foreachBatch`` function that appends the carts abandoned since the micro-batch before to ``base``/abandoned.

    It reads only what earlier micro-batches left, and writes only folders of its own number, so running a micro-batch
    again gives the same result. A cart that arrives after its deadline is judged on arrival; a purchase that arrives after
    the cart was judged takes nothing back.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = (parse_json_value(batch)
                  .withColumns({"event_type": canonical_event_type("event_type"), "page": F.col("properties")["page"]})
                  .drop("msg_key", "event_value", "properties").persist())
        try:
            messages = user_events(parsed).where("event_time is not null")
            newest = messages.agg(F.unix_micros(F.max("event_time"))).first()[0]
            events = first_deliveries(spark, messages, batch_id, f"{base}/redeliveries", REDELIVERY_MEMORY)
            shopping = (events.where("event_type in ('add_to_cart', 'purchase')")
                        .select("event_id", "user_id", "event_type", "event_time", "page").persist())
            try:
                store_and_judge(shopping, newest, batch_id)
            finally:
                shopping.unpersist()
        finally:
            parsed.unpersist()

    def store_and_judge(events: DataFrame, newest: int | None, batch_id: int) -> None:
        carts = events.where("event_type = 'add_to_cart'").select("event_id", "user_id", F.col("event_time").alias("cart_time"), "page")
        purchases = (events.where("event_type = 'purchase'").groupBy("user_id", F.date_trunc("hour", "event_time").alias("hour"))
                     .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")))
        cart_times, purchase_times = Observation(), Observation()
        (carts.observe(cart_times, F.unix_micros(F.min("cart_time")).alias("first"), F.unix_micros(F.max("cart_time")).alias("last"))
         .write.mode("overwrite").parquet(f"{base}/carts/batch_id={batch_id}"))
        (purchases.observe(purchase_times, F.unix_micros(F.max("last")).alias("last"))
         .write.mode("overwrite").parquet(f"{base}/purchases/batch_id={batch_id}"))
        first_cart, last_cart, last_purchase = cart_times.get["first"], cart_times.get["last"], purchase_times.get["last"]

        own_carts, own_purchases = read_batches(spark, CARTS, f"{base}/carts", [batch_id]), read_batches(spark, PURCHASES, f"{base}/purchases", [batch_id])
        earlier = read_batches(spark, PROGRESS, f"{base}/progress", [batch_id - 1] if batch_id else []).collect()
        before = max((b.latest_event for b in earlier), default=_LONG_AGO)
        latest = before if newest is None else max(before, newest)

        # a cart is due once the watermark is past it by the time to purchase
        judged, due = (t - _micros(WATERMARK_DELAY) - _micros(TIME_TO_PURCHASE) for t in (before, latest))
        cart_time = F.unix_micros("cart_time")
        waiting = read_batches(spark, CARTS, f"{base}/carts", [b.batch_id for b in earlier if (b.last_cart or _LONG_AGO) > judged])
        candidates = waiting.where(cart_time > judged).unionByName(own_carts).where(cart_time <= due)
        since = judged if first_cart is None else min(judged, first_cart)
        bought = read_batches(spark, PURCHASES, f"{base}/purchases", [b.batch_id for b in earlier if (b.last_purchase or _LONG_AGO) > since])
        unpurchased(candidates, bought.unionByName(own_purchases)).write.mode("overwrite").parquet(f"{base}/abandoned/batch_id={batch_id}")

        needed = [b for b in earlier if (b.last_cart or _LONG_AGO) > due or (b.last_purchase or _LONG_AGO) > due - _micros(LATE_CARTS)]
        spark.createDataFrame([*map(tuple, needed), (batch_id, latest, last_cart, last_purchase)], PROGRESS) \
            .coalesce(1).write.mode("overwrite").parquet(f"{base}/progress/batch_id={batch_id}")

    return process


def find_abandoned_carts(spark: SparkSession, messages: DataFrame, base: str) -> DataFrame:
    """Take in what is new in the stream ``messages`` and return all carts found abandoned so far.

    ``base`` holds all data and checkpoints of the job; a run that follows a crash or a stop continues there.
    """
    (messages.writeStream.foreachBatch(judge_carts(spark, base)).option("checkpointLocation", f"{base}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(CARTS).parquet(f"{base}/abandoned").select("event_id", "user_id", "cart_time", "page")


def stream_abandoned_carts_job(spark: SparkSession, root: str) -> DataFrame:
    return find_abandoned_carts(spark, stream_parquet(spark, table_path(root, "topic_messages")), work_dir(spark, "abandoned_carts"))
