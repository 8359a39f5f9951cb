"""Rule files: the header CSV format rules are written in, and loading written rule files.

A written rule file lives at ``.../sim_<master>_<N>/associationrules/<algorithm>/<file>.csv``
and holds ``antecedent, consequent, accuracy``, item lists being labels joined by ', ' in no
fixed order. Loading parses them back into sorted itemsets and takes the run's configuration,
dataset number and algorithm from the path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.functions.itemsets import parse_item_list

RULES_CSV_SCHEMA = "antecedent string, consequent string, accuracy double"


def write_rules_csv(
    rules: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    measures: Sequence[str] = ("accuracy",),
    groups: DataFrame | None = None,
) -> None:
    """Write rules as header CSV, one folder (and one file) per value of ``partition_cols``.

    The run's rules replace all rules written to ``path`` before, also those of groups that have none
    now. Item lists holding commas are quoted. ``groups`` names the groups that were mined; one without
    rules gets a file that holds the header alone.
    """
    cols = list(partition_cols)
    layout = ["antecedent", "consequent", *measures]
    (
        rules.select(*cols, *layout)
        .repartition(*cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*cols)
        .option("header", True)
        .csv(path)
    )
    if groups is None:
        return
    spark = rules.sparkSession
    folder_name = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    empty = spark.createDataFrame([], rules.select(*layout).schema)
    for group in groups.select(*cols).distinct().join(rules.select(*cols), cols, "left_anti").collect():
        folder = "/".join(folder_name(c, group[c]) for c in cols)
        empty.write.mode("overwrite").option("header", True).csv(f"{path}/{folder}")


def read_rules_csv(spark: SparkSession, path: str, partition_cols: Sequence[str] = ("algorithm", "dataset")) -> DataFrame:
    """Read rule CSV files with the declared schema; a header mismatch fails the read.

    ``partition_cols`` names the folder levels below ``path``; their values are read as text.
    """
    return (
        spark.read.schema(", ".join([RULES_CSV_SCHEMA, *[f"{c} string" for c in partition_cols]]))
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", False)
        .csv(path)
    )


def run_folder(file_path: Column) -> Column:
    """The run folder of a rule file: the path up to ``/associationrules/``."""
    return F.regexp_extract(file_path, r"^(.*)/associationrules/", 1)


def folder_master(folder: Column) -> Column:
    """Configuration name: tokens 2-4 of ``sim_<master>_<N>`` (``sim_yarn_w4_c4_1`` -> ``yarn_w4_c4``)."""
    name = F.element_at(F.split(folder, "/"), -1)
    return F.array_join(F.slice(F.split(name, "_"), 2, 3), "_")


def folder_dataset(folder: Column) -> Column:
    """Dataset number N of ``sim_<master>_<N>`` (its last token)."""
    name = F.element_at(F.split(folder, "/"), -1)
    return F.element_at(F.split(name, "_"), -1).try_cast("int")


def load_rule_files(rule_files: DataFrame, *extra: Column | str) -> DataFrame:
    """``(row_id, master, dataset, algorithm, antecedent, consequent, accuracy)`` with sorted itemsets,
    followed by the ``extra`` columns of ``rule_files``."""
    folder = run_folder(F.col("file_path"))
    return rule_files.select(
        "row_id",
        folder_master(folder).alias("master"),
        folder_dataset(folder).alias("dataset"),
        F.regexp_extract("file_path", r"/associationrules/([^/]+)/", 1).alias("algorithm"),
        parse_item_list(F.col("antecedent")).alias("antecedent"),
        parse_item_list(F.col("consequent")).alias("consequent"),
        "accuracy",
        *extra,
    )
