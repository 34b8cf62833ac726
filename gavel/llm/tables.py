"""Reading the input tables and putting intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes a result under `spark.checkpoint.dir` and reads it back.

    Later steps then start from files that outlive any executor, and nothing
    before them runs twice.
    """
    return stored_at(df, purpose)[0]


def stored_at(df: DataFrame, purpose: str, *by: str) -> tuple[DataFrame, str]:
    """As `stored`, with the new folder, which can be given to `discard` once nothing reads it any more.

    Columns in `by` split it into subfolders, which can be discarded one by one.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Removes a folder, or a subfolder, that `stored_at` has made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that `df` does not have yet, whatever the letter case."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
