"""Access to the stored tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fusewatch import schemas
from fusewatch.session import is_folder

TABLE_SCHEMAS: dict[str, StructType] = {
    "threat_messages": schemas.TOPIC_RECORD,
    "camera_readings": schemas.CAMERA_READING,
    "camera_frames": schemas.FILE_TABLE,
    "fusion_files": schemas.FILE_TABLE,
    "incident_log": schemas.INCIDENT_LOG,
    "feed_downloads": schemas.FEED_DOWNLOAD,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a file stream of its Parquet files.

    A table is either a single Parquet file or a folder of them; new files that
    land beside it (matching the table's name) are picked up as they arrive.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
