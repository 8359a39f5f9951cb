"""Tables kept between the passes of one job, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismine.session import shared_dir


def stored(df: DataFrame, level: int = 3) -> DataFrame:
    """Write ``df`` once as Parquet, compressed at ``level``, in the shared folder and return it as read back.

    Later passes read the files, so a lost executor never forces the work before them to run
    again, and Spark knows the table's true size when it plans a join.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", level).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """What a document goes by where ids may repeat: its id, null last, and a hash of its text."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the documents whose :func:`row_key` is in column ``key`` of ``gone``."""
    gone = gone.select("key.*").distinct()
    key = {name: row_key().getField(name) for name in gone.columns}
    same = key["id"].eqNullSafe(gone["id"]) & (key["digest"] == gone["digest"])
    return docs.join(gone, same, "left_anti").select(*docs.columns)
