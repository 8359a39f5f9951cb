"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Columns are selected later by each job, so Catalyst prunes the scan to what a query uses and
    pushes its filters into the Parquet reader.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files, with a fixed schema.

    A table stored as a folder streams its files as they appear; a table stored as one file is
    picked out of ``data_dir`` by name.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
