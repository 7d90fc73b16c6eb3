"""The exam store: versions of tables partitioned by ``exam_id`` and, for tables
keyed by candidate, also by a hash bucket of ``user_id``.

A write never changes a file.  Spark writes the new rows of some partitions to a
*layer*, a folder of its own, beside a list of the partitions that the layer
replaces.  A small version file then names the layers of every table.  It appears
at once, so readers see all tables of a commit or none, and a job that stops
before it leaves the store as it was.  Layers that no version names are waste.

Other layers hold changes of single candidates: rows to add, or the only rows of
the candidates listed beside them.  So a write costs as much as the rows it brings,
however many the table has.  Now and then a table's layers are merged.

The store lies over a read-only source folder of ``<name>.parquet`` files, the
lowest layer of each table.  Opening a store costs nothing, and a job writes only
the partitions that it changes.  A store has one writer at a time; readers may
come at any moment and keep their version as long as they like.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examrank import schemas
from examrank.session import spread, stored
from examrank.sources.tables import read_table, table_file

PARTITION = "exam_id"
BUCKET = "user_bucket"
LAYER = "layer"
USER_TABLES = ("sheets", "answer_rows", "review_answers", "review_sheets", "standings", "refresh_results")
EXAM_TABLES = ("questions", "item_difficulties")
DEFAULT_USER_BUCKETS = 16
MOST_LAYERS = 24  # of a table; then they are merged into one

# Layers that change single candidates instead of whole partitions have names that begin so.
ADDED, UPSERTED = "added-", "upserted-"
CANDIDATE = T.StructType([T.StructField("exam_id", T.LongType()), T.StructField("user_id", T.LongType())])
PLACE = "_place"


def user_bucket(user_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(buckets)).cast("int")


def keys_of(name: str) -> list[str]:
    """The columns that a table is partitioned by."""
    return [PARTITION, BUCKET] if name in USER_TABLES else [PARTITION] if name in EXAM_TABLES else []


def place_in(layers: list[str]) -> Column:
    """How late a row's layer was written; 0 is below all layers."""
    return F.array_position(F.array(*map(F.lit, layers)), F.col(LAYER)).cast("int")


def without_older(rows: DataFrame, replaced: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` but those that a later layer has replaced by ``keys``."""
    later = replaced.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(PLACE).alias("_later"))
    same = reduce(Column.__and__, [F.col(k) == F.col(f"_{k}") for k in keys])
    return rows.join(later, same & (F.col(PLACE) < F.col("_later")), "left_anti")


class ExamStore:
    def __init__(self, spark: SparkSession, root: str, source: str | None = None,
                 user_buckets: int = DEFAULT_USER_BUCKETS, version: int | None = None):
        """``version`` opens the store as it was then, for reading."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.source = source
        self.user_buckets = user_buckets
        self._fixed = version
        self._pending: dict | None = None  # tables as the open commit will leave them
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- files ----------------------------------------------------------------
    def exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        """Put a whole new file in place at once."""
        part = f"{self.root}/_parts/{uuid.uuid4().hex}"
        out = self._fs.create(self._Path(part), False)
        out.write(bytearray(text.encode()))
        out.close()
        self._fs.mkdirs(self._Path(path).getParent())
        if self.exists(path) or not self._fs.rename(self._Path(part), self._Path(path)):
            raise RuntimeError(f"{path} is there already: another job has changed the store")

    def _names(self, folder: str) -> list[str]:
        found = self._fs.listStatus(self._Path(folder)) if self.exists(folder) else []
        return [name for s in found if not (name := s.getPath().getName()).startswith(".")]

    # -- versions ---------------------------------------------------------------
    def version(self) -> int:
        """Number of the newest version; 0 is the source alone."""
        return self._fixed if self._fixed is not None else max(map(int, self._names(f"{self.root}/versions")), default=0)

    def at(self, version: int) -> "ExamStore":
        """The store as it was at a version."""
        return ExamStore(self.spark, self.root, self.source, self.user_buckets, version)

    def _tables(self) -> dict[str, dict]:
        """Per written table: ``base``, a layer in the source's place or NULL, and the ``layers`` above it."""
        if self._pending is not None:
            return self._pending
        number = self.version()
        return json.loads(self.read_text(f"{self.root}/versions/{number:010d}")) if number else {}

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commits inside make one version at the end.  Until then only this object sees them; an error drops them."""
        if self._pending is not None:
            yield
            return
        if self._fixed is not None:
            raise RuntimeError("an old version can't be changed")
        number, self._pending = self.version(), self._tables()
        before = json.dumps(self._pending)
        try:
            yield
            after = json.dumps(self._pending)
        finally:
            self._pending = None
        if after != before:
            self._write_text(f"{self.root}/versions/{number + 1:010d}", after)

    # -- reading ------------------------------------------------------------
    def _folder(self, kind: str, name: str, layer: str) -> str:
        return f"{self.root}/{kind}/{name}/{LAYER}={layer}"

    def _rows(self, name: str, layers: list[str]) -> DataFrame:
        fields = schemas.TABLES[name].fields + [T.StructField(BUCKET, T.IntegerType())] * (name in USER_TABLES)
        schema = T.StructType([*fields, T.StructField(LAYER, T.StringType())])
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/rows/{name}").parquet(*[self._folder("rows", name, x) for x in layers])

    def _base(self, name: str, base: str | None) -> DataFrame:
        if base:
            rows = self._rows(name, [base]).drop(LAYER)
        elif self.source is not None and self.exists(table_file(self.source, name)):
            rows = read_table(self.spark, table_file(self.source, name), name)
        else:
            rows = self.spark.createDataFrame([], schemas.TABLES[name])
        return rows.withColumn(BUCKET, self.bucket_of(F.col("user_id"))) if name in USER_TABLES and not base else rows

    def _replaced(self, name: str, layers: list[str]) -> DataFrame:
        """The partitions that the layers replace, each with the last layer that does."""
        keys = keys_of(name)
        schema = T.StructType([T.StructField(PARTITION, T.LongType()), T.StructField(BUCKET, T.IntegerType())][:len(keys)] + [T.StructField(LAYER, T.StringType())])
        parts = self.spark.read.schema(schema).option("basePath", f"{self.root}/parts/{name}").parquet(*[self._folder("parts", name, x) for x in layers])
        return parts.groupBy(*keys).agg(F.max_by(LAYER, place_in(layers)).alias(LAYER))

    def _changes(self, kind: str, name: str, layers: list[str], schema: T.StructType) -> DataFrame:
        """What the layers hold for candidates, with its bucket and layer."""
        schema = T.StructType([*schema.fields, T.StructField(LAYER, T.StringType())])
        found = self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}/{name}").parquet(*[self._folder(kind, name, x) for x in layers])
        return found.withColumn(BUCKET, self.bucket_of(F.col("user_id")))

    def _read(self, name: str, only: Column | None = None) -> DataFrame:
        """Rows of a table with its partition columns; ``only`` selects partitions and prunes the scans."""
        table = self._tables().get(name, {"base": None, "layers": []})
        cut = (lambda rows: rows) if only is None else (lambda rows: rows.where(only))
        rows = cut(self._base(name, table["base"]))
        layers, keys = table["layers"], keys_of(name)
        changes = [x for x in layers if x.startswith((ADDED, UPSERTED))]
        upserts = [x for x in layers if x.startswith(UPSERTED)]
        whole = [x for x in layers if x not in changes]
        place = place_in(layers).alias(PLACE)
        rows = rows.select("*", F.lit(0).alias(PLACE))
        if whole:
            replaced = cut(self._replaced(name, whole))
            own = cut(self._rows(name, whole)).join(replaced, [*keys, LAYER], "left_semi").select("*", place).drop(LAYER)
            rows = own.unionByName(rows.join(replaced, keys, "left_anti"))
        if changes:
            new = cut(self._changes("changes", name, changes, schemas.TABLES[name])).select("*", place).drop(LAYER)
            if whole:
                new = without_older(new, replaced.select(*keys, place), keys)
            rows = rows.unionByName(new)
        if upserts:
            again = cut(self._changes("candidates", name, upserts, CANDIDATE)).groupBy(*CANDIDATE.names).agg(F.max(place_in(layers)).alias(PLACE))
            rows = without_older(rows, again, CANDIDATE.names)
        return rows.drop(PLACE)

    def read(self, name: str) -> DataFrame:
        return self._read(name).select(*schemas.TABLES[name].fieldNames())

    __getitem__ = read

    def read_for_users(self, name: str, keys: DataFrame) -> DataFrame:
        """Rows of ``name`` in the exams and user buckets of the (exam_id, user_id) ``keys``: every row of
        those candidates, read without scanning the rest of the table.

        Exams and buckets are literal filters, so the scans skip all other folders."""
        exams, buckets = keys.where(f"{PARTITION} is not null").agg(F.collect_set(PARTITION), F.collect_set(self.bucket_of(F.col("user_id")))).first()
        only = F.col(PARTITION).isin(exams) & F.col(BUCKET).isin(buckets) if exams else F.lit(False)
        return self._read(name, only).select(*schemas.TABLES[name].fieldNames())

    def bucket_of(self, user_id: Column) -> Column:
        return user_bucket(user_id, self.user_buckets)

    # -- writing ------------------------------------------------------------
    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rows of a table keyed by candidate, shuffled by partition and with its bucket column.

        Steps that keep both, such as windows over `keys_of` and more columns, can be written without another shuffle."""
        return spread(rows.withColumn(BUCKET, self.bucket_of(F.col("user_id"))), PARTITION, BUCKET)

    def _write_rows(self, name: str, rows: DataFrame) -> str:
        layer = uuid.uuid4().hex
        keys = keys_of(name)
        gathered = BUCKET in keys and BUCKET in rows.columns
        out = rows.select(*schemas.TABLES[name].fieldNames(), *[BUCKET] * gathered)
        if BUCKET in keys and not gathered:
            out = out.withColumn(BUCKET, self.bucket_of(F.col("user_id")))
        # The hint gathers each partition's rows into few writers (AQE splits a skewed partition
        # and merges small ones), so a write makes about one file per partition.
        (out.hint("rebalance", *keys) if keys and not gathered else out).write.partitionBy(*keys).parquet(self._folder("rows", name, layer))
        return layer

    def stage(self, name: str, rows: DataFrame, exam_ids: Iterable[int]) -> "Staged":
        """Write ``rows`` as the only ones of the exams ``exam_ids``.

        Nothing is visible until the returned :class:`Staged` is committed.  An exam without new
        rows ends empty; rows of other exams are ignored."""
        replaced = self.spark.createDataFrame([(e,) for e in sorted({int(e) for e in exam_ids})], f"{PARTITION} long")
        if name in USER_TABLES:
            replaced = replaced.withColumn(BUCKET, F.explode(F.sequence(F.lit(0), F.lit(self.user_buckets - 1))))
        layer = self._write_rows(name, rows)
        replaced.coalesce(1).write.parquet(self._folder("parts", name, layer))
        return Staged(self, name, layer)

    def stage_changes(self, name: str, rows: DataFrame, keys: DataFrame | None = None) -> "Staged":
        """Write ``rows`` of a table keyed by candidate as the only ones of the (exam_id, user_id) ``keys``,
        or without ``keys`` as more rows.  No other row is read or written."""
        layer = (ADDED if keys is None else UPSERTED) + uuid.uuid4().hex
        rows.select(*schemas.TABLES[name].fieldNames()).write.parquet(self._folder("changes", name, layer))
        if keys is not None:
            keys.select(*CANDIDATE.names).distinct().write.parquet(self._folder("candidates", name, layer))
        return Staged(self, name, layer)

    def commit(self, *staged: "Staged") -> None:
        """Make the staged rows of all given tables visible at once."""
        with self.together():
            for change in staged:
                table = self._pending.setdefault(change.name, {"base": None, "layers": []})
                table["layers"] = [*table["layers"], change.layer]
                if len(table["layers"]) > MOST_LAYERS:
                    table["layers"] = [self._merged(change.name, table["layers"])]

    def _merged(self, name: str, layers: list[str]) -> str:
        """One new layer with the partitions that these replace or change."""
        changes, keys = [x for x in layers if x.startswith((ADDED, UPSERTED))], keys_of(name)
        found = [self._replaced(name, whole).select(*keys)] if (whole := [x for x in layers if x not in changes]) else []
        found += [self._changes("changes", name, changes, schemas.TABLES[name]).select(*keys)] if changes else []
        found += [self._changes("candidates", name, upserts, CANDIDATE).select(*keys)] if (upserts := [x for x in changes if x.startswith(UPSERTED)]) else []
        parts = stored(reduce(DataFrame.unionByName, found).distinct())
        layer = self._write_rows(name, self._read(name).join(parts, keys, "left_semi").drop(BUCKET))
        parts.coalesce(1).write.parquet(self._folder("parts", name, layer))
        return layer

    def replace_exams(self, name: str, rows: DataFrame, exam_ids: Iterable[int]) -> None:
        """Swap the rows of ``exam_ids`` for ``rows``; an exam without new rows ends with none."""
        self.commit(self.stage(name, rows, exam_ids=exam_ids))

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """Replace the whole table; the source no longer shows through."""
        layer = self._write_rows(name, rows)
        with self.together():
            self._pending[name] = {"base": layer, "layers": []}

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table keyed by candidate; rows without an exam are left out."""
        self.commit(self.stage_changes(name, rows.where(f"{PARTITION} is not null")))

    def max_id(self, name: str, col: str = "id") -> int:
        """Highest id in a table, 0 when empty (a scan of the id column)."""
        v = self.read(name).agg(F.max(col)).first()[0]
        return int(v or 0)

    def reserve_ids(self, name: str, span: int) -> int:
        """Reserve ``span`` fresh ids for table ``name``; returns the first.

        The highest reserved id is kept as the name of a small marker file,
        created before the ids are used, so a job that dies after reserving
        only leaves a gap and a later job never reuses an id.  Only the first
        reservation of a table scans its id column."""
        folder = f"{self.root}/_ids/{name}"
        marks = [int(n.split("-", 1)[1]) for n in self._names(folder) if n.startswith("upto-")]
        last = max(marks) if marks else self.max_id(name)
        upto = last + max(int(span), 0)
        self._fs.create(self._Path(f"{folder}/upto-{upto:020d}"), False).close()
        return last + 1


class Staged:
    """A layer of one table, written but not yet visible."""

    def __init__(self, store: ExamStore, name: str, layer: str):
        self.store, self.name, self.layer = store, name, layer

    def rows(self) -> DataFrame:
        """The new rows, for steps that go on from them."""
        return self.store._rows(self.name, [self.layer]).select(*schemas.TABLES[self.name].fieldNames())

    def commit(self) -> None:
        self.store.commit(self)
