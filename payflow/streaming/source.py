"""Raw landing tables read as streams.

A landing table is a folder of Parquet (or CSV) files, one per delivery; a
path naming a single file streams just that file. Files are taken in the
order they land, so rows arrive in ingestion order, in batches of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payflow.schemas import LANDING_COLUMNS, RAW_COLUMNS
from payflow.sources.raw import conform_raw, landed_path, read_any, require_columns
from payflow.sources.tables import CSV_OPTIONS, is_folder


def raw_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one raw landing table by column name, null tokens mapped.

    `path` may lie on any file system that Spark reads. Where only a `.csv` table of the name has landed,
    that is streamed.
    """
    path = landed_path(spark, path).rstrip("/")
    probe = read_any(spark, path)
    require_columns(probe, RAW_COLUMNS[table] + LANDING_COLUMNS[table], table)
    reader = spark.readStream.schema(probe.schema)
    folder = path
    if not is_folder(spark, path):
        folder, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".csv"):
        return conform_raw(reader.options(**CSV_OPTIONS, multiLine=True).csv(folder), table)
    return conform_raw(reader.parquet(folder), table)
