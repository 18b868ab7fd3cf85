"""Ingest the store catalog CSV under its original headers.

The header is checked before anything else is read: a file that lacks a
required column fails at once, naming what is missing. The rows are then read
with an explicit schema (every field as text), typed, and numbered in file
order; the numbering is written with the table, so it is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinca.functions.ranking import global_position
from vinca.operators.catalog import REQUIRED_HEADERS, MissingColumnsError, missing_columns

# CSV options for RFC 4180 files: quoted fields may span lines and a quote
# inside a field is doubled.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
               "mode": "PERMISSIVE", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Field texts read as missing, besides the empty field.
NA_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
             "None", "<NA>", "#N/A", "#NA"]

# Original header -> our column name and type, for the required and the
# known extra columns; other extra columns are kept as text.
HEADER_COLUMNS = {
    "URL": ("url", "string"),
    "Name": ("name", "string"),
    "Icon URL": ("icon_url", "string"),
    "Average User Rating": ("avg_rating", "double"),
    "User Rating Count": ("rating_count", "long"),
    "Description": ("description", "string"),
    "Developer": ("developer", "string"),
    "Primary Genre": ("primary_genre", "string"),
    "Genres": ("genres", "string"),
    "price": ("price", "double"),
    "age_rating": ("age_rating", "string"),
    "languages": ("languages", "string"),
    "size_bytes": ("size_bytes", "long"),
    "release_date": ("release_date", "string"),
}


# Spark's casts also take suffixes such as ``5d``, which are no numbers here.
NUMBER = r"(?i)^\s*[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|inf|infinity|nan)\s*$"
WHOLE_NUMBER = r"^\s*[+-]?\d+\s*$"


def csv_headers(spark: SparkSession, path: str) -> list[str]:
    """The header names of the CSV at ``path``; only the header is read."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def missing_headers(spark: SparkSession, path: str) -> DataFrame:
    """``(missing)``: one row per required header absent from the file."""
    missing = missing_columns(csv_headers(spark, path), REQUIRED_HEADERS)
    return spark.createDataFrame([(m,) for m in missing], "missing string")


def _text(c: Column) -> Column:
    return F.when((c == "") | c.isin(NA_TOKENS), F.lit(None)).otherwise(c)


def _typed(c: Column, kind: str) -> Column:
    text = _text(c)
    if kind == "string":
        return text
    number = F.when(text.rlike(NUMBER), text.try_cast("double"))
    if kind == "double":
        return F.when(~F.isnan(number), number)
    whole = number.isNotNull() & ~F.isnan(number) & (number == F.floor(number)) \
        & (F.abs(number) < F.lit(9.2e18))
    # Whole numbers are read as such, since a double rounds the larger ones.
    return F.coalesce(F.when(text.rlike(WHOLE_NUMBER), F.trim(text).try_cast("long")),
                      F.when(whole, number.cast("long")))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``(file, record, text)``: the records of all CSV files at ``path``, numbered
    from 0 (the header) in each file, however many tasks share one file.

    A line break belongs to a field if an odd number of quotes stands before it.
    Every task counts the quotes of its own part of a file. Sums over the parts
    before it, one row each, then tell whether a part begins inside a field and
    which record that is. Quotes must be paired, as RFC 4180 has it.
    """
    value = F.col("value")
    part, earlier = ["file", "part"], Window.partitionBy("file").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    in_order = Window.partitionBy(part).orderBy("line")
    lines = (spark.read.text(path, lineSep="\n")
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                     F.monotonically_increasing_id().alias("line"), "value",
                     (F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))).alias("quotes"))
             .withColumn("odd", (F.sum("quotes").over(in_order) - F.col("quotes")) % 2))
    parts = (lines.groupBy(part).agg((F.sum("quotes") % 2).alias("flips"), F.count_if(F.col("odd") == 0).alias("even"),
                                     F.count_if(F.col("odd") == 1).alias("uneven"))
             .withColumn("inside", F.coalesce(F.sum("flips").over(earlier), F.lit(0)) % 2)
             .withColumn("begun", F.when(F.col("inside") == 0, F.col("even")).otherwise(F.col("uneven")))
             .select(*part, "inside", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("before")))
    begins = (F.col("odd") == F.col("inside")).cast("long")
    ordered = F.array_sort(F.collect_list(F.struct("part", "line", "value")))
    return (lines.join(parts, part)
            .withColumn("record", F.col("before") + F.sum(begins).over(in_order) - 1)
            .groupBy("file", "record")
            .agg(F.array_join(F.transform(ordered, lambda x: x["value"]), "\n").alias("text"))
            .withColumn("text", F.regexp_replace("text", r"\r\z", "")))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog rows of the CSV at ``path``, typed and numbered from 0 in
    file order (``row_pos``); a large file is read by many tasks. Raises
    ``MissingColumnsError`` first if a required header is absent."""
    headers = csv_headers(spark, path)
    missing = missing_columns(headers, REQUIRED_HEADERS)
    if missing:
        raise MissingColumnsError(missing)
    schema = T.StructType([T.StructField(h, T.StringType()) for h in headers])
    raw = (csv_records(spark, path).filter("record > 0 and text != ''")
           .select("file", "record", F.from_csv("text", schema.toDDL(), CSV_OPTIONS).alias("fields")))
    numbered = global_position(raw, [F.col("file"), F.col("record")], "row_pos", start=0)
    cols = [F.col("row_pos")]
    for h in headers:
        name, kind = HEADER_COLUMNS.get(h, (h, "string"))
        cols.append(_typed(F.col("fields").getField(h), kind).alias(name))
    return numbered.select(*cols)


def ingest_catalog_csv(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Read the catalog CSV and write it as the catalog table; returns the
    written table."""
    read_catalog_csv(spark, path).write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)
