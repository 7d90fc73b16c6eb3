"""Reading exam tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examrank import schemas


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet at ``path`` (a file or a folder,
    partitioned by ``exam_id`` or not) with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def table_file(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class TableFolder:
    """A folder holding one ``<name>.parquet`` per table, read lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_file(self.base_dir, name), name)

    __getitem__ = read


def scan_exam(
    sheets: DataFrame,
    exam_ids: Iterable[int],
    user_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Rows of the chosen exams, and of the chosen users when given.

    Every version is kept.  An empty list selects nothing and NULL never
    matches.  On a table partitioned by ``exam_id`` the filter prunes
    partitions; on a flat Parquet file it is pushed into the scan.
    """
    exam_ids = [int(e) for e in exam_ids if e is not None]
    out = sheets.where(F.col("exam_id").isin(exam_ids) if exam_ids else F.lit(False))
    if user_ids is not None:
        user_ids = [int(u) for u in user_ids if u is not None]
        out = out.where(F.col("user_id").isin(user_ids) if user_ids else F.lit(False))
    return out
