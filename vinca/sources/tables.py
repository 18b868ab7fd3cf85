"""Read the stored tables of the three applications.

A folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Columns are selected by name so that a wider file still yields the documented
schema, and Parquet pushes filters and the column list down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOG_COLUMNS = [
    "row_pos", "url", "name", "icon_url", "avg_rating", "rating_count",
    "description", "developer", "primary_genre", "genres",
    "price", "age_rating", "languages", "size_bytes", "release_date",
]

SCHEMAS: dict[str, T.StructType] = {
    "games": T.StructType([
        T.StructField("row_pos", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("icon_url", T.StringType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("rating_count", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("developer", T.StringType()),
        T.StructField("primary_genre", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("age_rating", T.StringType()),
        T.StructField("languages", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("release_date", T.StringType()),
    ]),
    "accounts": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "signup_requests": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("username", T.StringType()),
    ]),
    "interaction_log": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_url", T.StringType()),
        T.StructField("interaction_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "incoming_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("username", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("interaction_type", T.StringType()),
        T.StructField("raw_value", T.StringType()),
    ]),
    "feedback_sheets": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("liked", T.IntegerType()),
        T.StructField("played", T.IntegerType()),
    ]),
    "utterances": T.StructType([
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "weather_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "frames": T.StructType([
        T.StructField("frame_id", T.LongType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]),
    "detections": T.StructType([
        T.StructField("det_id", T.LongType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("w", T.IntegerType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
    ]),
    "cascade_tests": T.StructType([
        T.StructField("test_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        *[T.StructField(c, T.IntegerType()) for c in (
            "win_w", "win_h", "stage", "need", "ax", "ay", "aw", "ah", "bx", "by", "bw", "bh")],
        T.StructField("cut", T.DoubleType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    """Where the table ``name`` lives in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream source accepts for the table: the Parquet file
    itself is matched through a one-character glob, so a table stored as a
    single file and one stored as a folder of parts both stream."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, keeping the documented columns in their documented order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its explicit schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(tables_dir, name))
