"""Balanced shards by vector bin packing.

Every group of equal texts has a vector: its bytes, words and rows. Groups are packed one by one, largest
first, into the shard whose remaining room has the greatest dot product with the vector, which evens out all
three measures at once. Packing is sequential, so small groups are first bundled by a hash of their text into
a fixed number of bundles; these are small against a shard, and only their sums reach the driver. A group too
large for one shard is split into pieces of a bounded size. Places within a shard follow from the bundles'
row counts, so no task orders a whole shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipekit.session import read_table, work_dir

SHARDS = 16
BUNDLES = 1 << 14
LARGEST_PIECE = 1 / 8  # of a shard
MEASURES = ("bytes", "words", "rows")


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every vector; all measures are shares of one shard's room."""
    room, chosen = np.ones((shards, vectors.shape[1])), np.zeros(len(vectors), dtype=int)
    for k in np.argsort(-vectors.max(axis=1), kind="stable"):
        chosen[k] = np.argmax(room @ vectors[k])
        room[chosen[k]] -= vectors[k]
    return chosen


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place of every row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``, which numbers the
    rows of a shard from 0 without gaps. Equal texts share a shard unless together they exceed an eighth of one
    in bytes, words or rows. A null text counts as empty.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "sharding")
    text = F.coalesce("text", F.lit(""))
    (docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.crc32(text.cast("binary")).alias("text_crc32"),
                 (F.octet_length(text) + 1).cast("long").alias("size"),
                 F.expr(r"regexp_count(coalesce(text, ''), r'\s+')").cast("long").alias("words")).write.parquet(path))
    rows = spark.read.parquet(path)
    sums = [F.sum("size").alias("bytes"), F.sum(F.col("words") + 1).alias("words"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    capacity = np.array([max(1, total[m] or 0) for m in MEASURES]) / shards

    parts = F.ceil(F.greatest(*(F.col(m) / float(c * LARGEST_PIECE) for m, c in zip(MEASURES, capacity))))
    large = (rows.groupBy("text_hash").agg(*sums).withColumn("pieces", parts.cast("int")).where("pieces > 1")
             .select("text_hash", "pieces").orderBy("text_hash").collect())
    # at most an eighth of a shard each, so there are fewer than 3 * 8 * shards large groups
    first = BUNDLES + np.cumsum([0, *(g.pieces for g in large)])
    pieces = spark.createDataFrame([(g.text_hash, g.pieces, int(k)) for g, k in zip(large, first)],
                                   "text_hash long, pieces int, first_piece int")
    bundle = F.coalesce(F.col("first_piece") + F.pmod(F.xxhash64("doc_id"), "pieces"),
                        F.pmod("text_hash", F.lit(BUNDLES))).cast("int")
    bundled = rows.join(F.broadcast(pieces), "text_hash", "left").withColumn("bundle", bundle)

    found = bundled.groupBy("bundle").agg(*sums).orderBy("bundle").collect()
    vectors = np.array([[b[m] for m in MEASURES] for b in found], dtype=float).reshape(-1, len(MEASURES)) / capacity
    filled, plan = [0] * shards, []
    for own, shard in zip(found, pack(vectors, shards).tolist()):
        plan.append((own.bundle, shard, filled[shard]))
        filled[shard] += own.rows
    planned = F.broadcast(spark.createDataFrame(plan, "bundle int, shard int, before long"))
    in_bundle = Window.partitionBy("bundle").orderBy("doc_id", "text_hash")
    return (bundled.withColumn("place", F.row_number().over(in_bundle) - 1).join(planned, "bundle")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))


def sharding_job(spark: SparkSession, tables: str) -> DataFrame:
    """Shards of near equal bytes for all documents."""
    return assign_shards(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
