"""Reading tables with their declared schemas, and the tables that jobs write.

`read_table` checks a table's own schema against the declared one before
reading, so a missing or retyped column raises instead of silently reading as
null. `TableStore` keeps stored tables as ordinary Parquet folders: rows are
appended with Spark's writer, and a change of stored rows overwrites the
partitions that hold them, from a batch that was written first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel import schemas
from gavel.functions.time import as_date
from gavel.session import new_work_dir


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def _same_type(declared: T.DataType, actual: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(actual, T.ArrayType):
        return _same_type(declared.elementType, actual.elementType)
    return type(declared) is type(actual)


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared column is present with its type."""
    present = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, present[field.name]):
            problems.append(
                f"column {field.name} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


# Successful schema checks of single files, keyed by (path, declared schema) and
# holding the file's (modification time, length) at the time of the check.
_CHECKED_FILES: dict[tuple[str, str], tuple[int, int]] = {}


def read_table(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Read a Parquet table with an explicit schema, checking the stored one first.

    The check reads only file footers, and an unchanged single file is checked
    once per process. Projection and filters applied later still reach the
    scan, so untouched columns are never decoded.
    """
    if strict:
        key = (path, schema.json())
        stamp = _Fs(spark).file_stamp(path)
        if stamp is None or _CHECKED_FILES.get(key) != stamp:
            check_schema(spark.read.parquet(path).schema, schema, path)
            if stamp is not None:
                _CHECKED_FILES[key] = stamp
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_catalog_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """Read a table registered in the session catalog, checking it against the declared schema."""
    table = spark.table(name)
    check_schema(table.schema, schema, name)
    return table.select(*[F.col(f.name) for f in schema.fields])


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet` with the declared schema of `name`."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", schemas.TABLES[name])


def materialise(df: DataFrame, purpose: str = "batch") -> DataFrame:
    """Compute `df` once into a new Parquet folder under the shared checkpoint folder
    and return it read back.

    This cuts lineage like a reliable checkpoint, but computes the plan only
    once (a checkpoint of an uncached plan computes it twice), and a lost
    executor afterwards costs a re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _Fs:
    """Minimal Hadoop FileSystem access, so listings work on HDFS, S3 or local disk."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def file_stamp(self, path: str) -> tuple[int, int] | None:
        """(modification time, length) of a single file; None for a folder or a missing path."""
        p = self._path(path)
        fs = p.getFileSystem(self._conf)
        if not fs.exists(p):
            return None
        status = fs.getFileStatus(p)
        if status.isDirectory():
            return None
        return int(status.getModificationTime()), int(status.getLen())

    def exists(self, path: str) -> bool:
        """Whether a file or folder exists."""
        p = self._path(path)
        return bool(p.getFileSystem(self._conf).exists(p))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of `path`; [] when it does not exist."""
        p = self._path(path)
        fs = p.getFileSystem(self._conf)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` on any Hadoop file system; [] when it does not exist."""
    return _Fs(spark).list_dirs(path)


class TableStore:
    """Stored auction tables, one Parquet folder `<root>/<table>` each.

    `schemas.LAYOUT` names the tables that are partitioned: staging by auction
    month, so that dated reads skip earlier months, and upserted tables by a hash
    of their key, so that an upsert rewrites only the partitions its rows fall in.

    A store can start from tables that must not change, `<seed_dir>/<table>.parquet`.
    Rows appended to such a table are kept beside it in `<root>/<table>_added`; the
    first upsert or rewrite copies the whole table into the store.

    Appends may run at the same time. Upserts and rewrites need a table for
    themselves. Both can be run again after a stop and end in the same table.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir.rstrip("/") if seed_dir else None
        self._fs = _Fs(spark)

    def _written(self, folder: str) -> bool:
        return self._fs.exists(f"{self.root}/{folder}/_SUCCESS")

    def _has_seed(self, name: str) -> bool:
        return bool(self.seed_dir) and self._fs.exists(f"{self.seed_dir}/{name}.parquet")

    def _seeded(self, name: str) -> bool:
        """Whether the table still is the one that the store started from."""
        return self._has_seed(name) and not self._written(name)

    def has_table(self, name: str) -> bool:
        """Whether the table has ever been written, here or before."""
        return self._seeded(name) or self._written(name)

    def _read_folder(self, name: str, folder: str, schema: T.StructType) -> DataFrame:
        """All rows of a folder, with its partition columns."""
        if not self._written(folder):
            rows = self.spark.createDataFrame([], schema)
            return rows.withColumns(schemas.layout_of(name)) if schemas.layout_of(name) else rows
        partitions = [T.StructField(column, T.IntegerType()) for column in schemas.layout_of(name)]
        return self.spark.read.schema(T.StructType([*schema.fields, *partitions])).parquet(f"{self.root}/{folder}")

    def read(self, name: str, schema: T.StructType | None = None, from_day: str | dt.date | None = None) -> DataFrame:
        """The rows of a stored table. `from_day` keeps those of staged lots auctioned that day or later."""
        schema = schema or schemas.TABLES[name]
        rows = self._read_folder(name, f"{name}_added" if self._seeded(name) else name, schema)
        if from_day is not None:
            day = as_date(from_day)
            # The first condition is on partition columns and skips whole months.
            rows = rows.filter(schemas.month_number("auction_year", "auction_month") >= day.year * 12 + day.month)
        rows = rows.select(*schema.fieldNames())
        if self._seeded(name):
            rows = read_table(self.spark, f"{self.seed_dir}/{name}.parquet", schema).unionByName(rows)
        return rows if from_day is None else rows.filter(F.col("auction_date") >= F.lit(day))

    def read_appends(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The rows that were appended to the table since the store was started."""
        schema = schema or schemas.TABLES[name]
        return self._read_folder(name, f"{name}_added" if self._has_seed(name) else name, schema).select(*schema.fieldNames())

    def append(self, name: str, df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
        """Append rows by column name and return them. A failed write raises and adds nothing."""
        schema = schema or schemas.TABLES[name]
        rows = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
        layout = schemas.layout_of(name)
        folder = f"{name}_added" if self._seeded(name) else name
        laid_out = rows.withColumns(layout).hint("rebalance", *layout) if layout else rows
        laid_out.write.mode("append").partitionBy(*layout).parquet(f"{self.root}/{folder}")
        return rows

    def _overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the partitions that `df` has rows for; `df` must not read the table."""
        layout = schemas.layout_of(name)
        rows = df.select(*schemas.TABLES[name].fieldNames()).withColumns(layout).hint("rebalance", *layout)
        # The first write is of the whole table, which counts once all of it is there.
        mode = "dynamic" if self._written(name) else "static"
        rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*layout).parquet(f"{self.root}/{name}")

    def upsert(self, name: str, changed: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Put `merge(stored rows, changed rows)` in place of the stored rows, in the partitions that `changed` falls in.

        `merge` must keep every stored row's key. The list of touched partitions is
        bounded by their fixed number.
        """
        [(column, partition)] = schemas.layout_of(name).items()
        changed = materialise(changed, "upsert")
        touched = [row[0] for row in changed.select(partition.alias(column)).distinct().collect()]
        if not touched:
            return
        stored = self.read(name)
        if not self._seeded(name):
            stored = self._read_folder(name, name, schemas.TABLES[name]).filter(F.col(column).isin(touched)).drop(column)
        self._overwrite(name, materialise(merge(stored, changed), "upsert"))

    def rewrite(self, name: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace a partitioned table by `change(its rows)` and return it."""
        rows = materialise(change(self.read(name)), "rewrite")
        layout = schemas.layout_of(name)
        left = self._read_folder(name, name, schemas.TABLES[name]).select(*layout).distinct()
        emptied = left.exceptAll(rows.select(*[value.alias(column) for column, value in layout.items()]).distinct()).collect()
        self._overwrite(name, rows)
        for partition in emptied:  # as many as there are months at most, and usually none
            folder = "/".join(f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for column, value in partition.asDict().items())
            rows.limit(0).write.mode("overwrite").parquet(f"{self.root}/{name}/{folder}")
        return self.read(name)
