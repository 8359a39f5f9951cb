"""The training-corpus pipeline: from raw documents to a packing plan of training sequences.

Each stage is a function of the session, the documents that its predecessor kept, and the folder of
the other tables. Its result is written as Parquet, and the next stage reads the files, so a failed
stage starts again from what is already there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seismine.llm.decontamination import drop_leaks
from seismine.llm.exact_dedup import drop_copies
from seismine.llm.jaccard_join import drop_near_duplicates
from seismine.llm.packing import pack_corpus
from seismine.llm.quality import drop_low_quality
from seismine.session import shared_dir
from seismine.sources.tables import read_table

STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    rows = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, rows, data_dir).write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
    return rows
