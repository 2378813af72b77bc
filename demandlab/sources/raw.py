"""Readers for Parquet files from upstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandlab.errors import require_columns
from demandlab.sources import files, schemas

FILES_PER_BATCH = 1000


def _read(
    spark: SparkSession, paths: tuple[str, ...], required_schema: StructType
) -> DataFrame:
    df = spark.read.parquet(*paths)
    require_columns(df, required_schema.names, ", ".join(paths))
    return df


def read_trips(spark: SparkSession, *paths: str) -> DataFrame:
    """Read raw trips, keeping all source columns and types."""
    return _read(spark, paths, schemas.TRIPS)


def read_feed(spark: SparkSession, *paths: str) -> DataFrame:
    """Read live trip messages. Rows with the same ``message_id`` are duplicates."""
    return _read(spark, paths, schemas.FEED).select(*schemas.FEED.names)


def read_forecast_log(spark: SparkSession, *paths: str) -> DataFrame:
    """Read external forecasts, including all revisions."""
    return _read(spark, paths, schemas.FORECAST_LOG)


def read_studies(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the interventions whose effect on demand is to be estimated."""
    return _read(spark, paths, schemas.STUDIES)


def read_study_zones(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the treated and control zones for each study."""
    return _read(spark, paths, schemas.STUDY_ZONES)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet file, or the files that arrive in a directory and its subdirectories."""
    # An explicit schema reads missing columns as null, which would silently invalidate every row.
    sample_file = files.find_first_data_file(spark, path)
    if sample_file is not None:
        _read(spark, (sample_file,), schema)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("recursiveFileLookup", True).parquet(path)
