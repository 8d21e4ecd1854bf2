"""Versioned tables on plain Parquet: commits, time travel, merge, delete, restore, vacuum,
compaction and Z-order clustering.

Layout of a table folder::

    <table>/_commits/<version>.json   one small JSON document per commit
    <table>/data/<segment>/           Parquet files written by one commit

A version is a list of data segments plus a schema. Appending adds a segment (nothing is
rewritten); merge, delete and layout operations write one new segment with the new content.
A table may be laid out by the values of one column or by buckets of its keys; each value or bucket is then a segment
of its own, and changes rewrite only the segments they touch.
Restore commits a new version that points at an earlier version's segments. A commit exists
once its commit document exists; the document is created with "fail if present", so two
writers can never both commit the same version number, and a crashed write (data without a
commit document) is never visible. Data work always runs on Spark; the commit documents are
metadata of a few hundred bytes each.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipekit.session import remember_written, written_here

DEFAULT_RETENTION_HOURS = 168
ROWS_PER_FILE = 1_000_000
_PART, _NO_VALUE = "__part", "__none"


class VersionedTableError(RuntimeError):
    """An operation on a versioned table was rejected; nothing was committed."""


@dataclass
class Commit:
    version: int
    committed_at: dt.datetime
    operation: str
    num_rows: int
    segments: list[str]
    schema: str
    parameters: dict = field(default_factory=dict)
    layout: dict = field(default_factory=dict)  # {"column": name} or {"keys": [names], "buckets": number}
    bounds: dict = field(default_factory=dict)  # {"lo_<column>": lowest value, "hi_<column>": highest}, where they are kept

    def to_json(self) -> str:
        return json.dumps({
            "version": self.version,
            "committed_at": self.committed_at.isoformat(),
            "operation": self.operation,
            "num_rows": self.num_rows,
            "segments": self.segments,
            "schema": self.schema,
            "parameters": self.parameters,
            "layout": self.layout,
            "bounds": self.bounds,
        })

    @staticmethod
    def from_json(text: str) -> "Commit":
        d = json.loads(text)
        return Commit(d["version"], dt.datetime.fromisoformat(d["committed_at"]), d["operation"], d["num_rows"],
                      list(d["segments"]), d["schema"], d.get("parameters", {}), d.get("layout", {}), d.get("bounds", {}))


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def _part(layout: Mapping) -> Column:
    """Name of the segment part that a row belongs to."""
    if "keys" in layout:
        return F.pmod(F.xxhash64(*layout["keys"]), F.lit(layout["buckets"])).cast("string")
    return F.coalesce(F.col(layout["column"]).cast("string"), F.lit(_NO_VALUE))


def _part_of_segment(segment: str) -> str:
    return unquote(segment.rsplit(f"{_PART}=", 1)[1])


def _count_rows(df: DataFrame, write) -> int:
    observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def z_order_value(df: DataFrame, columns: Sequence[str], bounds: Mapping[str, tuple], bits: int = 20) -> Column:
    """Z-order (Morton) value of ``columns``: each column scaled to ``bits`` bits, bits interleaved.

    Numbers, dates and timestamps are scaled between their min and max. Text is mapped to a
    number by its first 7 characters after the prefix common to its min and max, which keeps the
    text order. ``bounds`` maps a column to (min, max, text_prefix_length) from one aggregate.
    """
    top = (1 << bits) - 1
    scaled = []
    for c in columns:
        lo, hi, prefix = bounds[c]
        value = _orderable_number(F.col(c), df.schema[c].dataType, prefix)
        lo = 0 if lo is None else lo
        span = F.lit(float(hi - lo) if hi is not None and hi > lo else 1.0)
        norm = F.coalesce(((value - F.lit(lo)) / span * top).cast("long"), F.lit(0).cast("long"))
        scaled.append(F.greatest(F.lit(0).cast("long"), F.least(F.lit(top).cast("long"), norm)))
    z = F.lit(0).cast("long")
    k = len(scaled)
    for i in range(bits):
        for j, s in enumerate(scaled):
            bit = F.shiftright(s, i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * k + j))
    return z


def _orderable_number(c: Column, dtype: T.DataType, text_prefix: int | None) -> Column:
    """A number that orders like the column: epoch micros, epoch days, the value, or text bytes."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.StringType):
        part = F.substring(c, (text_prefix or 0) + 1, 7)
        return F.conv(F.rpad(F.hex(F.encode(part, "UTF-8")), 14, "0"), 16, 10).cast("double")
    return c.cast("double")


def _common_prefix(a: str | None, b: str | None) -> int:
    if a is None or b is None:
        return 0
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


class VersionedTable:
    """A versioned Parquet table at ``path``.

    New content is committed with the lowest and highest values of the columns ``bounds_of``, found while it is written, so
    that Z-ordering by these columns need not read the table once more to find them.
    """

    def __init__(self, spark: SparkSession, path: str, bounds_of: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bounds_of = list(bounds_of)
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ commit log

    def _commit_dir(self):
        return self._Path(f"{self.path}/_commits")

    def commits(self) -> list[Commit]:
        """All commits, oldest first (metadata only)."""
        d = self._commit_dir()
        if not self._fs.exists(d):
            return []
        out = []
        for status in self._fs.listStatus(d):
            name = status.getPath().getName()
            if not name.endswith(".json"):
                continue
            stream = self._fs.open(status.getPath())
            try:
                reader = self.spark._jvm.java.io.BufferedReader(
                    self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
                out.append(Commit.from_json(reader.readLine()))
            finally:
                stream.close()
        return sorted(out, key=lambda c: c.version)

    def latest(self) -> Commit | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def _commit(self, base: Commit | None, operation: str, num_rows: int, segments: list[str], schema: T.StructType,
                parameters: Mapping | None = None, layout: Mapping | None = None, bounds: Mapping | None = None) -> Commit:
        """Commit the version after ``base``, the one the change was made from; fails if that version exists."""
        version = 0 if base is None else base.version + 1
        committed_at = dt.datetime.now(dt.timezone.utc)
        if base is not None and committed_at <= base.committed_at:
            committed_at = base.committed_at + dt.timedelta(milliseconds=1)
        commit = Commit(version, committed_at, operation, int(num_rows), segments, schema.json(), dict(parameters or {}),
                        dict(layout or {}), dict(bounds or {}))
        # written whole under another name first, so that a crash leaves no half commit behind
        written = self._Path(f"{self.path}/_commits/{version:020d}-{uuid.uuid4().hex}.tmp")
        out = self._fs.create(written, False)
        try:
            out.write(bytearray((commit.to_json() + "\n").encode("utf-8")))
        finally:
            out.close()
        sc, hadoop = self.spark.sparkContext, self.spark._jvm.org.apache.hadoop.fs
        no_overwrite = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        files = hadoop.FileContext.getFileContext(written.getFileSystem(sc._jsc.hadoopConfiguration()).getUri())
        try:
            files.rename(written, self._Path(f"{self.path}/_commits/{version:020d}.json"), no_overwrite)
        except Exception as exc:
            self._fs.delete(written, False)
            raise VersionedTableError(f"version {version} was committed concurrently") from exc
        return commit

    def _new_segment(self) -> str:
        name = f"data/{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
        remember_written(f"{self.path}/{name}")
        return name

    def _write_segment(self, df: DataFrame, files: int | None = None, sort_by: Sequence[Column] = ()) -> tuple[str, int]:
        segment = self._new_segment()
        if files:
            df = df.repartition(files) if not sort_by else df
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)

        def write(d: DataFrame) -> None:
            d.write.mode("errorifexists").parquet(f"{self.path}/{segment}")

        return segment, _count_rows(df, write)

    def _write_data(self, df: DataFrame, layout: Mapping) -> tuple[list[str], int]:
        """Segments of ``df`` by its layout, and its number of rows."""
        if not layout:
            segment, rows = self._write_segment(df)
            return [segment], rows
        segment = self._new_segment()
        folder = f"{self.path}/{segment}"
        rows = _count_rows(df.withColumn(_PART, _part(layout)).hint("rebalance", _PART),
                           lambda d: d.write.partitionBy(_PART).parquet(folder))
        names = [f.getPath().getName() for f in self._fs.listStatus(self._Path(folder))]
        return sorted(f"{segment}/{name}" for name in names if name.startswith(f"{_PART}=")), rows

    def _touched(self, base: Commit, parts: DataFrame) -> tuple[Commit, list[str]]:
        """``base`` reduced to the parts named in ``parts`` (one column), and the segments of all others."""
        if not base.layout:
            return base, []
        names = {r[0] for r in parts.distinct().collect()}  # as many as the table has parts at most, plus new ones
        inside = [s for s in base.segments if _part_of_segment(s) in names]
        return replace(base, segments=inside), [s for s in base.segments if s not in set(inside)]

    def _commit_parts(self, base: Commit, touched: Commit, others: list[str], df: DataFrame, operation: str,
                      parameters: Mapping) -> Commit:
        """Commit ``df`` in place of the touched segments; the others stay as they are."""
        kept = base.num_rows - self._read_commit(touched).count() if others else 0
        segments, rows = self._write_data(df, base.layout)
        return self._commit(base, operation, kept + rows, others + segments, df.schema, parameters, base.layout)

    # ------------------------------------------------------------ reads

    def _resolve(self, version: int | None = None, timestamp: dt.datetime | None = None) -> Commit:
        commits = self.commits()
        if not commits:
            raise VersionedTableError(f"no table at {self.path}")
        if version is not None:
            for c in commits:
                if c.version == version:
                    return c
            raise VersionedTableError(f"version {version} does not exist")
        if timestamp is not None:
            ts = _utc(timestamp)
            eligible = [c for c in commits if c.committed_at <= ts]
            if not eligible:
                raise VersionedTableError(f"no version committed at or before {ts.isoformat()}")
            return eligible[-1]
        return commits[-1]

    def readable(self, version: int) -> bool:
        commit = self._resolve(version)
        return all(self._fs.exists(self._Path(f"{self.path}/{s}")) for s in commit.segments)

    def _read_commit(self, commit: Commit) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(commit.schema))
        if not commit.segments:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path}/{s}" for s in commit.segments]
        missing = [p for p in paths if not self._fs.exists(self._Path(p))]
        if missing:
            raise VersionedTableError(f"data of version {commit.version} was removed by vacuum")
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, version: int | None = None, timestamp: dt.datetime | None = None) -> DataFrame:
        """The table at ``version`` or as of ``timestamp`` (version wins), else the latest."""
        return self._read_commit(self._resolve(version, timestamp))

    def read_parts(self, values: Sequence) -> DataFrame:
        """Rows of the latest version with one of ``values`` in the column that the table is laid out by."""
        base = self._resolve()
        if "column" not in base.layout:
            raise VersionedTableError("the table is not laid out by a column")
        names = {_NO_VALUE if v is None else str(v) for v in values}
        return self._read_commit(replace(base, segments=[s for s in base.segments if _part_of_segment(s) in names]))

    def history(self, limit: int | None = 20) -> DataFrame:
        """Commits newest first: version, committed_at, operation, num_rows, parameters."""
        rows = [(c.version, c.committed_at, c.operation, c.num_rows, json.dumps(c.parameters, sort_keys=True))
                for c in reversed(self.commits())]
        if limit is not None:
            rows = rows[:limit]
        schema = "version bigint, committed_at timestamp, operation string, num_rows bigint, parameters string"
        return self.spark.createDataFrame(rows, schema)

    # ------------------------------------------------------------ writes

    def write(self, df: DataFrame, mode: str = "overwrite", merge_schema: bool = False,
              operation: str = "WRITE", parameters: Mapping | None = None, partition_by: str | None = None,
              bucket_by: Sequence[str] | None = None, buckets: int | None = None) -> Commit:
        """Commit ``df`` as the new content (``overwrite``) or as added rows (``append``).

        New content may be laid out by the values of ``partition_by``, or by ``buckets`` of the keys ``bucket_by`` (by
        default one for every ``ROWS_PER_FILE`` rows). Later changes keep that layout.

        Appending with different columns fails unless ``merge_schema``, which widens the table
        schema by the new columns (existing rows read them as NULL).
        """
        latest = self.latest()
        if mode == "overwrite" or latest is None:
            layout = {"column": partition_by} if partition_by else {}
            if bucket_by:
                layout = {"keys": list(bucket_by), "buckets": buckets or max(1, -(-df.count() // ROWS_PER_FILE))}
            found = Observation()
            measured = df.observe(found, *self._bound_values(df, self.bounds_of)) if self.bounds_of else df
            segments, rows = self._write_data(measured, layout)
            return self._commit(latest, operation, rows, segments, df.schema, {"mode": mode, **(parameters or {})}, layout,
                                found.get if self.bounds_of else None)
        if mode != "append":
            raise ValueError("mode must be 'overwrite' or 'append'")
        current = T.StructType.fromJson(json.loads(latest.schema))
        names = current.fieldNames()
        for f in df.schema.fields:
            if f.name in names and current[f.name].dataType.simpleString() != f.dataType.simpleString():
                raise VersionedTableError(f"column {f.name} has type {f.dataType.simpleString()}, "
                                          f"table has {current[f.name].dataType.simpleString()}")
        extra = [f for f in df.schema.fields if f.name not in names]
        if extra and not merge_schema:
            raise VersionedTableError("new columns " + ", ".join(f.name for f in extra)
                                      + " need merge_schema=True")
        schema = T.StructType(list(current.fields) + [T.StructField(f.name, f.dataType, True) for f in extra])
        aligned = df.select(*[F.col(n) if n in df.columns else F.lit(None).cast(current[n].dataType).alias(n)
                              for n in names], *[F.col(f.name) for f in extra])
        segments, rows = self._write_data(aligned, latest.layout)
        return self._commit(latest, operation, latest.num_rows + rows, latest.segments + segments, schema,
                            {"mode": "append", **(parameters or {})}, latest.layout)

    def replace_parts(self, df: DataFrame, values: Sequence, operation: str = "REPLACE",
                      parameters: Mapping | None = None) -> Commit:
        """Commit ``df`` as the whole content of the parts ``values``; all other parts keep their files.

        ``df`` holds rows of these parts alone; a part without rows disappears.
        """
        base = self._resolve()
        if "column" not in base.layout:
            raise VersionedTableError("the table is not laid out by a column")
        names = [(_NO_VALUE if v is None else str(v),) for v in values]
        touched, others = self._touched(base, self.spark.createDataFrame(names, "part string"))
        aligned = df.select(*T.StructType.fromJson(json.loads(base.schema)).fieldNames())
        return self._commit_parts(base, touched, others, aligned, operation, parameters or {})

    def upsert(self, source: DataFrame, merge_keys: Sequence[str], update_columns: Sequence[str] | None = None,
               insert_all: bool = True, parameters: Mapping | None = None) -> Commit:
        """MERGE ``source`` into the table on ``merge_keys`` (NULL keys never match).

        Matched rows take ``update_columns`` (default: every source column) from the source;
        unmatched source rows are inserted (``insert_all``), target columns missing from the
        source being NULL; unmatched target rows stay. Fails, committing nothing, when a key
        occurs twice in the source.
        """
        keys = list(merge_keys)
        key_present = F.lit(True)
        for k in keys:
            key_present = key_present & F.col(k).isNotNull()
        repeated = source.filter(key_present).groupBy(*keys).count().filter(F.col("count") > 1)
        if repeated.take(1):
            raise VersionedTableError("the merge source holds a key more than once")
        base = self._resolve()
        schema = T.StructType.fromJson(json.loads(base.schema))
        by_key = set(base.layout.get("keys", [base.layout.get("column")])) <= set(keys)
        typed = source.select(*[F.col(k).cast(schema[k].dataType) for k in keys])
        touched, others = self._touched(base, typed.select(_part(base.layout))) if base.layout and by_key else (base, [])
        target = self._read_commit(touched)
        tcols = target.columns
        updates = list(update_columns) if update_columns is not None else [c for c in source.columns if c not in keys]
        t = target.select(*[F.col(c).alias(f"__t_{c}") for c in tcols], F.lit(True).alias("__t_present"))
        s = source.select(*[F.col(c).alias(f"__s_{c}") for c in source.columns], F.lit(True).alias("__s_present"))
        condition = [t[f"__t_{k}"] == s[f"__s_{k}"] for k in keys]
        joined = t.join(s, condition, "full_outer" if insert_all else "left_outer")
        matched = F.col("__t_present") & F.col("__s_present")
        target_only = F.col("__t_present") & F.col("__s_present").isNull()
        out = []
        for c in tcols:
            tc = F.col(f"__t_{c}")
            sc = F.col(f"__s_{c}") if c in source.columns else F.lit(None).cast(target.schema[c].dataType)
            if c in keys:
                value = F.when(F.col("__t_present").isNotNull(), tc).otherwise(sc)
            elif c in updates and c in source.columns:
                value = F.when(matched, sc).when(target_only, tc).otherwise(sc)
            else:
                value = F.when(F.col("__t_present").isNotNull(), tc).otherwise(sc)
            out.append(value.cast(target.schema[c].dataType).alias(c))
        merged = joined.select(*out)
        params = {"merge_keys": keys, "update_columns": updates, "insert_all": insert_all, **(parameters or {})}
        return self._commit_parts(base, touched, others, merged, "MERGE", params)

    def delete_where(self, condition: str | Column) -> Commit:
        """Delete rows where ``condition`` is TRUE; rows where it is FALSE or NULL stay."""
        cond = F.expr(condition) if isinstance(condition, str) else condition
        base = self._resolve()
        touched, others = base, []
        if base.layout:
            touched, others = self._touched(base, self._read_commit(base).where(cond).select(_part(base.layout)))
        current = self._read_commit(touched)
        observation = Observation(f"delete_{uuid.uuid4().hex[:8]}")
        flagged = current.observe(observation, F.count_if(F.coalesce(cond, F.lit(False))).alias("deleted"))
        kept = flagged.filter(~F.coalesce(cond, F.lit(False)))
        segments, _ = self._write_data(kept, base.layout) if touched.segments else ([], 0)
        deleted = int(observation.get["deleted"]) if touched.segments else 0
        text = condition if isinstance(condition, str) else str(condition)
        return self._commit(base, "DELETE", base.num_rows - deleted, others + segments, current.schema,
                            {"condition": text, "num_deleted": deleted}, base.layout)

    def restore(self, version: int | None = None, timestamp: dt.datetime | None = None) -> Commit:
        """Commit a new version whose content is an earlier version's (no data is copied)."""
        if version is None and timestamp is None:
            raise VersionedTableError("restore needs a version or a timestamp")
        base, source = self._resolve(), self._resolve(version, timestamp)
        if not self.readable(source.version):
            raise VersionedTableError(f"data of version {source.version} was removed by vacuum")
        schema = T.StructType.fromJson(json.loads(source.schema))
        return self._commit(base, "RESTORE", source.num_rows, list(source.segments), schema,
                            {"restored_version": source.version}, source.layout, source.bounds)

    def vacuum(self, retention_hours: float = DEFAULT_RETENTION_HOURS, allow_short_retention: bool = False,
               now: dt.datetime | None = None) -> DataFrame:
        """Remove data of versions committed more than ``retention_hours`` ago, never data the
        current version (or any retained version) uses.

        Retention below the default must be allowed explicitly. Folders written by another
        process are not removed here; they are listed with ``removed = false``.
        Returns (segment, removed).
        """
        if retention_hours < DEFAULT_RETENTION_HOURS and not allow_short_retention:
            raise VersionedTableError(f"retention below {DEFAULT_RETENTION_HOURS} hours needs allow_short_retention")
        commits = self.commits()
        if not commits:
            return self.spark.createDataFrame([], "segment string, removed boolean")
        cutoff = _utc(now or dt.datetime.now(dt.timezone.utc)) - dt.timedelta(hours=retention_hours)
        current = commits[-1]
        retained = [c for c in commits if c.committed_at >= cutoff or c.version == current.version]
        live = {s for c in retained for s in c.segments}
        expired = sorted({s for c in commits for s in c.segments} - live)
        results = []
        for segment in expired:
            full = f"{self.path}/{segment}"
            p = self._Path(full)
            if not self._fs.exists(p):
                continue
            removed = written_here(full) and bool(self._fs.delete(p, True))
            results.append((segment, removed))
        return self.spark.createDataFrame(results, "segment string, removed boolean")

    def optimize(self, target_files: int | None = None, z_order_by: Sequence[str] | None = None,
                 rows_per_file: int | None = None, where: str | None = None) -> Commit:
        """Rewrite the current content into fewer, larger files, optionally Z-order clustered.

        The file count grows with the table, one for every ``rows_per_file`` rows (``ROWS_PER_FILE`` by default),
        unless ``target_files`` sets it. Z-ordering range-partitions
        by the interleaved bits of ``z_order_by`` and sorts each file by it, so per-file min/max of
        each of those columns cover narrow ranges. ``where`` limits the rewrite to matching rows;
        the rest is kept as it is.
        """
        latest = self._resolve()
        current = self._read_commit(latest)
        files = target_files
        if files is None:
            files = max(1, -(-latest.num_rows // (rows_per_file or ROWS_PER_FILE)))
        if where is not None:
            cond = F.coalesce(F.expr(where), F.lit(False))
            untouched, part = current.filter(~cond), current.filter(cond)
        else:
            untouched, part = None, current
        if z_order_by:
            kept = latest.bounds if where is None and all(f"lo_{c}" in latest.bounds for c in z_order_by) else None
            z = z_order_value(part, list(z_order_by), self._bounds(part, list(z_order_by), kept))
            laid = part.withColumn("__z", z).repartitionByRange(files, "__z").sortWithinPartitions("__z").drop("__z")
        else:
            laid = part.repartition(files)
        if untouched is not None:
            laid = laid.unionByName(untouched)
        segments, rows = self._write_data(laid, latest.layout)
        params = {"target_files": files, "z_order_by": list(z_order_by or []), "where": where}
        return self._commit(latest, "OPTIMIZE", rows, segments, current.schema, params, latest.layout, latest.bounds)

    @staticmethod
    def _bound_values(df: DataFrame, columns: Sequence[str]) -> list[Column]:
        """Aggregates ``lo_<column>`` and ``hi_<column>``."""
        aggs = []
        for c in columns:
            dtype = df.schema[c].dataType
            if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
                aggs += [F.min(F.unix_micros(F.col(c))).alias(f"lo_{c}"), F.max(F.unix_micros(F.col(c))).alias(f"hi_{c}")]
            elif isinstance(dtype, T.DateType):
                aggs += [F.min(F.unix_date(F.col(c))).alias(f"lo_{c}"), F.max(F.unix_date(F.col(c))).alias(f"hi_{c}")]
            elif isinstance(dtype, T.DecimalType):  # commit documents hold no decimals
                aggs += [F.min(c).cast("double").alias(f"lo_{c}"), F.max(c).cast("double").alias(f"hi_{c}")]
            else:
                aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
        return aggs

    @classmethod
    def _bounds(cls, df: DataFrame, columns: Sequence[str], kept: Mapping | None = None) -> dict[str, tuple]:
        """Bounds of ``columns`` for :func:`z_order_value`, from ``kept`` values or else from the rows."""
        row = kept or df.agg(*cls._bound_values(df, columns)).first()
        bounds = {}
        for c in columns:
            lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
            if isinstance(df.schema[c].dataType, T.StringType):
                prefix = _common_prefix(lo, hi)
                lo_n = int((lo or "").encode("utf-8")[prefix:prefix + 7].hex().ljust(14, "0"), 16)
                hi_n = int((hi or "").encode("utf-8")[prefix:prefix + 7].hex().ljust(14, "0"), 16)
                bounds[c] = (lo_n, hi_n, prefix)
            else:
                bounds[c] = (lo, hi, None)
        return bounds
