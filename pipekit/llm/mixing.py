"""Mix sources of a corpus to target weights.

The words of a source, laid end to end, are packed into blocks of a fixed length, which is shorter in small
sources so that these can be taken in part too. The mix is a set of slots, each filled with one block. A source
gets as many slots as its target needs, and a fraction of a slot is a chance of one more; every slot draws its
output shard on its own, so the source counts of the shards are multinomial draws while each source still
meets its target. A source's slots run through all its blocks once before any block repeats, each pass in
its own pseudorandom order: an affine map of the block numbers, computed for each slot without any table.
The blocks are then joined by number, and the mix is written shard by shard as pieces of documents. What it takes
of a document is the sum of its pieces.

Everything is DataFrame expressions. Running positions come from sums over small parts of a source, so a
source that holds most of the corpus is never ordered in one task. Only the table of sources, with one
row for each, is ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipekit.session import read_table, work_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
LEAST_BLOCKS = 16
SHARD_BLOCKS = 4096
MOST_PASSES = 3
PARTS = 1024
SLOTS_PER_ROW = 10_000

# Primes below 2**20: multipliers of the affine maps. Those that do not divide the number of blocks give permutations.
MULTIPLIERS = (1048573, 1048571, 1048559, 1048549, 1048517, 1048507, 1048447, 1048433)


def source_targets(sizes: DataFrame, most: float = MOST_PASSES) -> DataFrame:
    """Words each source gives to a mix as large as the corpus.

    ``sizes`` has ``source`` and ``source_size``. In order of their names, null last, sources weigh 1, 2, 3
    and so on repeating. No target exceeds ``most`` times its source; what that leaves over goes to the others
    by weight. Adds ``source_number``, ``weight`` and ``target``.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weighed = (sizes.withColumn("source_number", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.col("source_number") % 3 + 1)
               .withColumn("limit", F.lit(float(most)) * F.col("source_size")))
    # From the source that reaches its limit first: the level is what a unit of weight gets if all before are at their limit.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "source_number")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (weighed.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(everywhere))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .drop("limit", "level"))


def _documents_in_order(docs: DataFrame) -> DataFrame:
    """Size and place of every document within its part of its source."""
    in_part = Window.partitionBy("source", "part").orderBy("doc_id", "text_hash")
    return (docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                        F.coalesce(F.expr(f"regexp_count(text, r'{WORD_PATTERN}')"), F.lit(0)).cast("long").alias("size"))
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
            .withColumn("row", F.row_number().over(in_part))
            .withColumn("in_part", F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))


def _block_size(block_words: int) -> Column:
    """Words in a block of a source: ``block_words``, or fewer where that would make few blocks."""
    return F.least(F.lit(block_words), F.ceil(F.col("source_size") / LEAST_BLOCKS)).cast("long")


def mix_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix: ``source_number``, ``slot``, ``shard`` and the ``block`` that fills it."""
    chance = F.pmod(F.xxhash64("source_number", F.lit("rest")), F.lit(1_000_000)) / 1_000_000
    planned = (targets.where("source_size > 0")
               .withColumn("blocks", F.ceil(F.col("source_size") / _block_size(block_words)))
               .withColumn("passes", F.floor(F.col("target") / F.col("source_size")))
               .withColumn("rest", F.col("target") / F.col("source_size") - F.col("passes"))
               .withColumn("slots", F.col("passes") * F.col("blocks") + F.floor(F.col("rest") * F.col("blocks") + chance))
               .withColumn("shards", F.ceil(F.sum("target").over(Window.partitionBy()) / (SHARD_BLOCKS * block_words))))
    # few rows become very many slots: their own size says nothing about the tasks they need
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = (planned.where("slots > 0")
             .withColumn("first", F.explode(F.expr(f"sequence(0, slots - 1, {SLOTS_PER_ROW})")))
             .repartition(tasks, "source_number", "first")
             .withColumn("slot", F.explode(F.expr(f"sequence(first, least(first + {SLOTS_PER_ROW}, slots) - 1)"))))
    multipliers = F.filter(F.array(*(F.lit(p).cast("long") for p in MULTIPLIERS)), lambda p: F.col("blocks") % p != 0)
    draw = F.xxhash64("source_number", F.floor(F.col("slot") / F.col("blocks")), F.lit("order"))
    return (slots.withColumn("multipliers", multipliers)
            .withColumn("multiplier", F.element_at("multipliers", (F.pmod(draw, F.size("multipliers")) + 1).cast("int")))
            .withColumn("block", F.pmod((F.col("slot") % F.col("blocks")) * F.col("multiplier")
                                        + F.pmod(draw, F.col("blocks")), F.col("blocks")))
            .withColumn("shard", F.pmod(F.xxhash64("source_number", "slot", F.lit("shard")), F.col("shards")))
            .select("source_number", "slot", "shard", "block"))


def write_mix(docs: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix the rows of ``docs`` (doc_id, text, source); returns the rows as placed in their sources, and the mix.

    The mix has a row for each piece of a document in a slot: ``shard``, ``source_number``, ``slot``, ``block``,
    ``doc_id``, ``text_hash``, ``first_word`` (of the document, from 0) and ``words``; ``part`` and ``row`` tell rows
    of ``docs`` apart that repeat an id. Its files hold whole shards, with the slots of all sources shuffled.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "mixing")
    _documents_in_order(docs).write.parquet(f"{path}/documents")
    placed = spark.read.parquet(f"{path}/documents")
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    parts = (parts.join(targets, parts.source.eqNullSafe(targets.source)).drop(targets.source)
             .select(F.col("source").alias("part_source"), F.col("part").alias("part_number"), "before", "source_number",
                     "source_size", "target"))
    begun = (placed.join(parts, placed.source.eqNullSafe(parts.part_source) & (placed.part == parts.part_number))
             .withColumn("start", F.col("before") + F.col("in_part")).withColumn("end", F.col("start") + F.col("size")))
    from_word = F.greatest("start", F.col("block") * F.col("block_size"))
    pieces = (begun.where("size > 0").withColumn("block_size", _block_size(block_words))
              .withColumn("block", F.explode(F.expr("sequence(start div block_size, (end - 1) div block_size)")))
              .withColumn("first_word", from_word - F.col("start"))
              .withColumn("words", F.least("end", (F.col("block") + 1) * F.col("block_size")) - from_word)
              .select("source_number", "block", "doc_id", "text_hash", "first_word", "words", "part", "row"))
    (pieces.join(mix_slots(targets, block_words).hint("merge"), ["source_number", "block"])
     .select("shard", "source_number", "slot", "block", "doc_id", "text_hash", "first_word", "words", "part", "row")
     .repartition("shard").sortWithinPartitions("shard", F.xxhash64("source_number", "slot"), "part", "row")
     .write.parquet(f"{path}/mix"))
    return begun, spark.read.parquet(f"{path}/mix")


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of every row of ``docs`` (doc_id, text, source).

    Returns ``doc_id``, ``text_hash``, ``size`` (words), ``source_size``, ``target`` and ``taken`` (words the mix
    takes of the document, repeats counted). A text that is null, empty or only white space has no words and
    gives none. No document is used more than three times. Rows that repeat an id count on their own.
    """
    placed, mix = write_mix(docs, block_words)
    taken = mix.groupBy("source_number", "part", "row").agg(F.sum("words").alias("taken"))
    return placed.join(taken, ["source_number", "part", "row"], "left").select(
        "doc_id", "text_hash", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them whole.

    A part of a document taken beyond its whole copies gives one more copy with a chance equal to that part,
    drawn from a hash of the document. Documents without words have no weight in a mix and stay once.
    """
    share = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(1.0)
    chance = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit("copy")), F.lit(1_000_000)) / 1_000_000
    copies = (mix_documents(docs).withColumn("share", share)
              .select(F.col("doc_id").alias("mixed_id"), F.col("text_hash").alias("mixed_hash"),
                      (F.floor("share") + (chance < F.col("share") - F.floor("share")).cast("int")).alias("copies"))
              .groupBy("mixed_id", "mixed_hash").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0"))
    # rows travel as one column, so no name of theirs can clash
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    same = rows.doc_id.eqNullSafe(copies.mixed_id) & (rows.text_hash == copies.mixed_hash)
    return rows.join(copies, same).withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select("row.*")


def mixing_job(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix of all sources takes of every document."""
    return mix_documents(read_table(spark, tables, "documents")).drop("text_hash")
