"""Near-duplicate documents by order MinHash, verified by banded alignment.

A sketch tells a text's repeated five-word shingles apart by occurrence numbers, draws the few smallest under one
hash function and keeps them in text order, so two texts share a sketch when they share shingles *and* their order.
Texts that share a sketch are candidates. They are near copies when the longest common subsequence of their words,
found within the band a similar pair cannot leave, makes up at least 0.8 of all their words. Words decide, not
shingles, because one changed word changes five shingles: a copy with every twentieth word changed keeps 0.9 of its
words, but only 0.6 of its shingles.

Groups of copies may hold a large part of the corpus and meet in nearly all of their buckets. So every bucket first
compares its members with one leader only. All buckets draw leaders by the same order of texts, so a group mostly has the
same leader in all of its buckets, and each member meets few of them. That settles nearly every true group. Members of a
bucket which are then still in different classes are compared with one another in blocks inside the tasks, where a bound
from their word profiles discards almost all pairs before any text is read. Of any two classes the most similar pairs by
this bound are aligned first, and the others only while the classes stay apart; a bucket whose promising pairs have all
been aligned is not read again. No link between texts that share a sketch is lost, and no bucket is capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.llm.words import SHINGLE_WORDS, mix, shingles, word_hasher, words_of
from pipekit.operators.graph import connected_components
from pipekit.operators.joins import broadcast_if_small
from pipekit.session import read_table, work_dir

SIMILARITY = 0.8
SKETCHES = 20
SKETCH_SHINGLES = 3
SHORT_TEXT = 50  # words; up to here sketches of two-word shingles find what few five-word shingles would miss
PROFILE_BINS = 256
PROFILE_BITS = 2048
SETTLING_SHARE = 0.01
BLOCK_ROWS = 4096
TILE_COLUMNS = 8192
PAIRS_HELD = 200_000

_SEEDS = mix(np.arange(1, 2 * SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def label_occurrences(values: np.ndarray) -> np.ndarray:
    """Tell repeated shingles apart: the k-th occurrence of a value becomes a value of its own."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    if first.all():
        return values
    at = np.arange(len(values))
    occurrence = at - np.maximum.accumulate(np.where(first, at, 0))
    labelled = np.empty_like(values)
    labelled[order] = np.where(occurrence > 0, mix(ordered + occurrence.astype(np.uint64)), ordered)
    return labelled


def order_sketches(labelled: np.ndarray, size: int) -> np.ndarray:
    """One key for each hash function: its ``size`` smallest shingles, hashed in text order."""
    n, keys = len(labelled), []
    size = min(size, n)
    for rows in np.array_split(np.arange(SKETCHES), max(1, SKETCHES * n >> 20)):
        ranks = (labelled[None, :] ^ _SEEDS[rows, None]) * _SEEDS[rows + SKETCHES, None]
        at = np.argpartition(ranks, size - 1, axis=1)[:, :size] if size < n else np.tile(np.arange(n), (len(rows), 1))
        at.sort(axis=1)
        key = _SEEDS[rows] + np.uint64(size)
        for k in range(size):
            key = mix(key ^ labelled[at[:, k]]) + np.uint64(k)
        keys.append(key)
    return np.concatenate(keys)


def _content() -> Column:
    """Hash of the text; rows with equal texts are one node of the graph of links."""
    return F.unhex(F.md5(F.col("text")))


def _profile(labelled: np.ndarray) -> bytes:
    """Number of words, their counts in a few bins, and a bit for each of many more bins that holds any."""
    counts = np.bincount((labelled & np.uint64(PROFILE_BINS - 1)).astype(np.int64), minlength=PROFILE_BINS)
    bits = np.zeros(PROFILE_BITS, dtype=np.uint8)
    bits[((labelled >> np.uint64(20)) & np.uint64(PROFILE_BITS - 1)).astype(np.int64)] = 1
    return b"".join([np.int64(len(labelled)).tobytes(), np.packbits(bits).tobytes(),
                     np.minimum(counts, 255).astype(np.uint8).tobytes()])


def _read_profiles(profiles: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes, bits (as 64-bit words) and bin counts of all profiles."""
    rows = np.frombuffer(b"".join(profiles), np.uint8).reshape(-1, 8 + PROFILE_BITS // 8 + PROFILE_BINS)
    words = np.ascontiguousarray(rows[:, :-PROFILE_BINS]).view(np.uint64)
    return words[:, 0].astype(np.int64), words[:, 1:], rows[:, -PROFILE_BINS:]


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = word_hasher()
    for batch in batches:
        keys, profiles = [], []
        for text in batch.column("text"):
            words = hashes(words_of(text.as_py()))
            profiles.append(_profile(label_occurrences(words) if len(words) else words))
            found = [order_sketches(label_occurrences(shingles(words, size)), SKETCH_SHINGLES)
                     for size in ((SHINGLE_WORDS, 2) if len(words) <= SHORT_TEXT else (SHINGLE_WORDS,)) if len(words)]
            keys.append(np.concatenate(found).view(np.int64) if found else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("content"), pa.array(keys, pa.list_(pa.int64())), pa.array(profiles, pa.binary())],
            ["content", "keys", "profile"])


def common_length(a: np.ndarray, b: np.ndarray, reach: int) -> int:
    """Length of the longest common subsequence with partners at most ``reach`` places apart.

    Partners up to one tile further apart may count too. A row of the table of lengths is a bit vector over
    ``a``, cut into tiles: a bit is clear where the length grows by one. One addition then makes the next row,
    and its carry goes on to the tile on the right.
    """
    rows, length = b.tolist(), 0
    carries = bytearray(len(rows))
    for left in range(0, len(a), TILE_COLUMNS):
        tile = a[left:left + TILE_COLUMNS].tolist()
        places: dict[int, int] = {}
        for k, x in enumerate(tile):
            places[x] = places.get(x, 0) | 1 << k
        full = row = (1 << len(tile)) - 1
        for k in range(max(0, left - reach), min(len(rows), left + len(tile) + reach)):
            match = row & places.get(rows[k], 0)
            if match or carries[k]:
                added = row + match + carries[k]
                carries[k] = added >> len(tile)
                row = added & full | row ^ match
        length += len(tile) - row.bit_count()
    return length


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Common subsequence of two word sequences as a share of all their words.

    Pairs below ``least`` may come out as less than they have. A pair that reaches it leaves at most
    ``(1 - least) / (1 + least)`` of its words unaligned, so no aligned pair lies further than that
    from the diagonal.
    """
    total, shorter = len(a) + len(b), min(len(a), len(b))
    if not shorter or shorter < least * (total - shorter):
        return 0.0
    differs = a[:shorter] != b[:shorter]
    head = int(differs.argmax()) if differs.any() else shorter
    differs = a[::-1][:shorter - head] != b[::-1][:shorter - head]
    tail = int(differs.argmax()) if differs.any() else shorter - head
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    common = head + tail
    if len(a) and len(b):
        both = common + len(np.intersect1d(label_occurrences(a), label_occurrences(b), assume_unique=True))
        if both < least * (total - both):
            return 0.0
        common += common_length(a, b, int(total * (1 - least) / (1 + least)) + 1)
    return common / (total - common)


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = word_hasher()

    @lru_cache(maxsize=16)
    def sequence(text: str) -> np.ndarray:
        return hashes(words_of(text))

    for batch in batches:
        scores = [aligned_similarity(sequence(x.as_py()), sequence(y.as_py()))
                  for x, y in zip(batch.column("text_a"), batch.column("text_b"))]
        out = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(scores, pa.float64())],
                                         ["a", "b", "similarity"])
        yield out.filter(pa.array([s >= SIMILARITY for s in scores], pa.bool_()))


def _verify(spark: SparkSession, pairs: DataFrame, texts: DataFrame, path: str) -> DataFrame:
    """The candidate pairs (a, b) that are near copies, written to ``path``. ``texts`` has every text once."""
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    wanted = pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct()
    texts.join(broadcast_if_small(wanted), "content").write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
     .mapInArrow(_align_batches, "a binary, b binary, similarity double").write.parquet(f"{path}/links"))
    return spark.read.parquet(f"{path}/links")


def _highest_similarity(size_a, bits_a: np.ndarray, bins_a: np.ndarray, size_b, bits_b: np.ndarray, bins_b: np.ndarray) -> np.ndarray:
    """What the similarity of each two texts cannot exceed by their profiles."""
    # every bit that only one text has stands for a word that the other lacks
    common = np.minimum(size_a - np.bitwise_count(bits_a & ~bits_b).sum(axis=-1, dtype=np.int64),
                        size_b - np.bitwise_count(bits_b & ~bits_a).sum(axis=-1, dtype=np.int64))
    full = (bins_a == 255).any(axis=-1) | (bins_b == 255).any(axis=-1)
    common = np.where(full, common, np.minimum(common, np.minimum(bins_a, bins_b).sum(axis=-1, dtype=np.int64)))
    return common / np.maximum(size_a + size_b - common, 1)


def _similar_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) that may be similar by their profiles."""
    for batch in batches:
        if batch.num_rows:
            bound = _highest_similarity(*(x for c in ("profile_a", "profile_b") for x in _read_profiles(batch.column(c).to_pylist())))
            yield batch.select(["a", "b"]).filter(pa.array(bound >= SIMILARITY))


def _best_of_classes(pairs: list[np.ndarray], most: int) -> np.ndarray:
    """The ``most`` pairs with the highest bounds for every two classes; columns are low, high, bound, left and right."""
    rows = np.concatenate(pairs)
    rows = rows[np.lexsort((-rows[:, 2], rows[:, 1], rows[:, 0]))]
    at = np.arange(len(rows))
    first = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)][:len(rows)]
    return rows[at - np.maximum.accumulate(np.where(first, at, 0)) < most]


def _key_table(keys: pa.ListArray, unused: int) -> np.ndarray:
    """Sketches of all texts, one row for each; short texts have more, so the others' rows end in ``unused``."""
    sizes = np.diff(keys.offsets.to_numpy())
    table = np.full((len(sizes), sizes.max(initial=0)), unused)
    table[np.arange(table.shape[1]) < sizes[:, None]] = keys.flatten().to_numpy()
    return table


def _similar_in_block(most: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Pairs of different classes in one pair of blocks that may still be similar by their profiles.

    One similar pair makes two classes one, so only the ``most`` promising pairs of any two are returned. ``more`` tells
    whether that may have left some out. Two texts that also share a bucket with a smaller key are compared there.
    """
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        bucket, first, second = (k.as_py() for k in key)
        sizes, bits, bins = _read_profiles(rows.column("profile").to_pylist())
        blocks = rows.column("block").to_numpy()
        keys = _key_table(rows.column("keys").combine_chunks(), bucket)
        labels = rows.column("class").combine_chunks().dictionary_encode().indices.to_numpy()
        right = np.flatnonzero(blocks == second)
        right = right[np.argsort(sizes[right], kind="stable")]
        ordered, right_labels, right_bits, right_bins = sizes[right], labels[right], bits[right], bins[right]
        found, held = [np.empty((0, 5))], 0
        for place, k in enumerate(right if first == second else np.flatnonzero(blocks == first)):
            # no text is similar to one of less than that share of its words
            low = place + 1 if first == second else np.searchsorted(ordered, np.floor(sizes[k] * SIMILARITY))
            part = slice(low, np.searchsorted(ordered, np.ceil(sizes[k] / SIMILARITY), "right"))
            other = right_labels[part] != labels[k]
            if not other.any():
                continue
            bound = _highest_similarity(sizes[k], bits[k], bins[k], ordered[part], right_bits[part], right_bins[part])
            may = np.flatnonzero((bound >= SIMILARITY) & other)
            may = may[~((keys[right[part][may]] == keys[k]) & (keys[k] < bucket)).any(axis=1)]
            if len(may):
                its = right_labels[part][may]
                found.append(np.column_stack([np.minimum(its, labels[k]), np.maximum(its, labels[k]), bound[may],
                                              np.full(len(may), k), right[part][may]]))
                held += len(may)
                if held > PAIRS_HELD:
                    found, held = [_best_of_classes(found, most)], 0
        best = _best_of_classes(found, most)
        more = len(best) > 0 and bool(np.unique(best[:, :2], axis=0, return_counts=True)[1].max() >= most)
        contents = rows.column("content")
        pairs = [sorted((contents[x].as_py(), contents[y].as_py())) for x, y in best[:, 3:].astype(np.int64).tolist()]
        return pa.table({"key": pa.array([bucket] * len(pairs), pa.int64()), "a": pa.array([p[0] for p in pairs], pa.binary()),
                         "b": pa.array([p[1] for p in pairs], pa.binary()), "more": pa.array([more] * len(pairs), pa.bool_())})
    return compare


def _unsettled_pairs(members: DataFrame, classes: DataFrame, profiles: DataFrame, most: int,
                     keys: DataFrame | None = None) -> DataFrame:
    """Candidates (key, a, b, more) of buckets whose members still belong to different classes.

    There are up to ``most`` for any two classes of a block; ``more`` is true where a block may hold others. Of buckets
    with the same members the one with the smallest key is taken. ``keys`` limits the buckets to those still open.
    """
    labelled = members.join(classes, "content")
    mixed = (labelled.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"),
                                         F.bit_xor(F.xxhash64("content")).alias("one"),
                                         F.bit_xor(F.xxhash64("content", F.lit(1))).alias("two"))
             .where("low <> high").groupBy("n", "one", "two").agg(F.min("key").alias("key")))
    if keys is not None:
        mixed = mixed.join(keys, "key", "left_semi")
    parts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    blocked = (labelled.join(mixed.select("key", parts.alias("parts")), "key")
               .withColumn("block", F.pmod(F.xxhash64("content"), "parts").cast("int"))
               .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
               .select("key", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                       "block", "content", "class"))
    # comparing takes far longer than reading, so the tasks' number must not follow their bytes
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (blocked.join(profiles, "content").repartition(tasks, "key", "first", "second")
            .groupBy("key", "first", "second").applyInArrow(_similar_in_block(most), "key bigint, a binary, b binary, more boolean"))


def _leader_pairs(members: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each bucket's leader of this turn and one member of every other class in the bucket."""
    ones = (members.join(classes, "content").groupBy("key", "class")
            .agg(F.min(F.struct(F.xxhash64("content", F.lit(turn)).alias("draw"), "content")).alias("one")))
    leaders = (ones.groupBy("key").agg(F.min(F.struct("one", "class")).alias("leader"), F.count("*").alias("n"))
               .where("n > 1").select("key", F.col("leader.one.content").alias("leader"), F.col("leader.class").alias("leading")))
    return (ones.join(leaders, "key").where("class <> leading")
            .select(F.least("leader", "one.content").alias("a"), F.greatest("leader", "one.content").alias("b")).distinct())


def _may_be_similar(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs (a, b) that may be similar by their profiles."""
    profiles = profiles.select("content", "profile")
    return (pairs.join(profiles.toDF("a", "profile_a"), "a").join(profiles.toDF("b", "profile_b"), "b")
            .mapInArrow(_similar_batches, "a binary, b binary"))


def _merge_classes(classes: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """``classes`` after joining those that ``links`` connect, written to ``path``."""
    between = (links.join(classes.toDF("a", "class_a"), "a").join(classes.toDF("b", "class_b"), "b")
               .select("class_a", "class_b").distinct())
    merged = connected_components(between, "class_a", "class_b").toDF("class", "merged")
    (classes.join(broadcast_if_small(merged), "class", "left")
     .select("content", F.coalesce("merged", "class").alias("class")).write.parquet(path))
    return classes.sparkSession.read.parquet(path)


def _text_classes(docs: DataFrame, path: str) -> DataFrame:
    """Class of every text that shares a sketch with another, as (content, class); both are text hashes."""
    spark = docs.sparkSession
    texts = docs.where("text is not null").select(_content().alias("content"), "text")
    texts.mapInArrow(_sketch_batches, "content binary, keys array<bigint>, profile binary").write.parquet(
        f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")

    members = (sketches.select("content", "keys").dropDuplicates(["content"])
               .select(F.explode("keys").alias("key"), "content"))
    shared = (members.groupBy("key").agg(F.min("content").alias("low"), F.max("content").alias("high"))
              .where("low <> high").select("key"))
    members.join(shared, "key").distinct().write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    members.select("content", F.col("content").alias("class")).distinct().write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    # from here on only texts that share a sketch are read
    candidates = broadcast_if_small(classes.select("content"))
    for name, table in (("texts", texts), ("profiles", sketches)):
        table.join(candidates, "content").dropDuplicates(["content"]).write.parquet(f"{path}/{name}")
    texts, profiles = spark.read.parquet(f"{path}/texts"), spark.read.parquet(f"{path}/profiles")

    tried, number = [], classes.count()
    for turn in count():
        pairs = _may_be_similar(_leader_pairs(members, classes, turn), profiles)
        links = _verify(spark, pairs, texts, f"{path}/turn-{turn}")
        tried.append(f"{path}/turn-{turn}/pairs")
        found = links.count()
        if found:
            classes = _merge_classes(classes, links, f"{path}/classes-{turn}")
        # other leaders only pay where many texts resemble theirs without being copies
        if found <= SETTLING_SHARE * number or 2 * found >= spark.read.parquet(tried[-1]).count():
            break

    keys = None
    for turn in count():
        _unsettled_pairs(members, classes, profiles, 4 * 16 ** turn, keys).write.parquet(f"{path}/unsettled-{turn}")
        unsettled = spark.read.parquet(f"{path}/unsettled-{turn}")
        rest = unsettled.select("a", "b").distinct().join(spark.read.parquet(*tried), ["a", "b"], "left_anti")
        links = _verify(spark, rest, texts, f"{path}/rest-{turn}")
        tried.append(f"{path}/rest-{turn}/pairs")
        if not links.isEmpty():
            classes = _merge_classes(classes, links, f"{path}/classes-rest-{turn}")
        keys = unsettled.where("more").select("key").distinct()
        if keys.isEmpty():
            return classes


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Class of every row of ``docs`` (``id_col``, text): rows of a class are linked by near copies.

    Returns ``id_col``, ``class_id`` (smallest id of the class), ``class_rows`` and ``keep`` (true for one
    row of each class). Equal texts always share a class. A null text belongs to no copy: the row is a class
    of its own and stays. Texts without words match only equal texts. Rows that repeat an id keep their own
    classes by text; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "near-duplicates")
    classes = _text_classes(docs, path)
    (docs.select(F.col(id_col).alias("id"), _content().alias("content"), F.monotonically_increasing_id().alias("row"))
     .join(classes, "content", "left").withColumn("class", _own_class(F.col("row"))).write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")
    firsts = rows.groupBy("class").agg(F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("class_rows"))
    return rows.join(firsts, "class").select(
        F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "class_rows",
        (F.col("first.row") == F.col("row")).alias("keep"))


def _own_class(row: Column) -> Column:
    """Class of a row by its text's class, its text, or, without a text, the row itself."""
    return F.coalesce("class", "content", F.encode(F.concat(F.lit("row "), row.cast("string")), "UTF-8"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` (doc_id, text and any other columns) for each class: that of its smallest id.

    Rows with a null text belong to no class and all stay; empty texts are copies of one another.
    """
    path = work_dir(docs.sparkSession, "near-duplicates")
    rows = docs.where("text is not null").select("doc_id", _content().alias("content"), F.struct("*").alias("row"))
    classes = _text_classes(docs.select("text"), path)
    ids = (rows.select("doc_id", "content").join(classes, "content", "left")
           .select("doc_id", "content", F.coalesce("class", "content").alias("class")))
    firsts = (ids.groupBy("class").agg(F.min(F.struct("doc_id", "content")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("class", "first"))
    (ids.join(firsts, "class")
     .select("content", F.col("first.doc_id").alias("kept_id"), (F.col("first.content") == F.col("content")).alias("kept"))
     .distinct().write.parquet(f"{path}/copies"))
    # texts without copies are by far the most, and stay where they are
    marked = rows.join(broadcast_if_small(docs.sparkSession.read.parquet(f"{path}/copies")), "content", "left")
    alone = marked.where("kept is null").select("row.*")
    one = (marked.where(F.col("kept") & F.col("doc_id").eqNullSafe(F.col("kept_id")))
           .dropDuplicates(["content"]).select("row.*"))
    return alone.unionByName(one).unionByName(docs.where("text is null"))


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables, "documents").select("doc_id", "text"))
