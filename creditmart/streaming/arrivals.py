"""Streaming file readers for source tables."""

from pyspark.sql import DataFrame, SparkSession

from creditmart.schemas import SOURCE_SCHEMAS, TEXT, build_schema


def read_file_stream(
    spark: SparkSession,
    table_name: str,
    source_dir: str,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream a source table's Parquet or CSV files as they arrive in `source_dir`.

    The query fails if a CSV file's header does not match the declared columns.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        string_schema = build_schema(
            **dict.fromkeys(SOURCE_SCHEMAS[table_name].names, TEXT)
        )
        return reader.csv(
            source_dir, string_schema, header=True, escape='"', enforceSchema=False
        )
    return reader.load(source_dir, file_format, SOURCE_SCHEMAS[table_name])
