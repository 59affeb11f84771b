"""Taking in a landing folder of raw CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.landing import DELIVERY_DDL, read_deliveries


def take_in(spark: SparkSession, folder: str, target_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read every CSV file of a landing folder once into a stored table under `target_dir`.

    Returns the data lines (path, line_no, header, fields) and the files that can't be read (path, problem).
    """
    read_deliveries(spark, folder).write.mode("errorifexists").parquet(f"{target_dir}/deliveries")
    stored = spark.read.schema(DELIVERY_DDL).parquet(f"{target_dir}/deliveries")
    return stored.where("line_no > 0").select("path", "line_no", "header", "fields"), stored.where("problem is not null").select("path", "problem")
