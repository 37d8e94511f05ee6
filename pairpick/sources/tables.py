"""Access to the shop's source tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pairpick.session import task_count
from pairpick.sources.scratch import scratch_path

# Spark pads part file numbers to five digits, so name order breaks beyond this many files.
MAX_ORDERED_FILES = 100_000


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def unpack_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Restore text files archived as a ``(line_no, line)`` table and return their directory.

    Reading the files in name order preserves the original line order.
    """
    output_dir = scratch_path(spark, table_name)
    (
        load_table(spark, data_dir, table_name)
        .repartitionByRange(min(task_count(spark), MAX_ORDERED_FILES), "line_no")
        .sortWithinPartitions("line_no")
        .select("line")
        .write.text(output_dir)
    )
    return output_dir
