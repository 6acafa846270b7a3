"""Reading export files and analyst lookups straight from storage.

``read_export_files`` turns delivered text files into the
``(file_name, line_no, line, arrived_at)`` rows that the export parsers in
``corridorlab.sources.exports`` read.  Files are read as ordinary splittable
text, so a large file is spread over many tasks.  Line numbers come from the
splits: within a split, rows keep file order and get increasing ids; one row
per split counts its lines, a window over a file's splits (a handful of rows
per file) turns the counts into offsets, and each line's number is its
split's offset plus its position in the split.  The file's modification time
is its delivery time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from corridorlab.functions.text import normalize_column_name


def _decoded_path(col):
    # Storage paths arrive URL-encoded (a blank is %20); '+' is literal.
    return F.url_decode(F.regexp_replace(col, r"\+", "%2B"))


def read_export_files(spark: SparkSession, paths: str | Sequence[str], base: str | None = None) -> DataFrame:
    """Lines of export files: ``file_name`` (decoded path, relative to
    ``base`` when given), 1-based ``line_no``, raw ``line`` (a CR before the
    line break is kept) and ``arrived_at`` (modification time)."""
    raw = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    path = _decoded_path(F.col("_metadata.file_path"))
    path = F.regexp_replace(path, r"^file:(//)?", "")
    if base:
        path = F.regexp_replace(path, "^" + _literal_pattern(base.rstrip("/") + "/"), "")
    lines = raw.select(
        path.alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file_name", "_split").agg(
        F.min("_id").alias("_first"), F.count("*").alias("_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = lines.join(offsets.drop("_lines"), ["file_name", "_split"], "inner")
    return numbered.select(
        "file_name",
        (F.col("_offset") + (F.col("_id") - F.col("_first")) + 1).cast("bigint").alias("line_no"),
        "line",
        "arrived_at",
    )


def _literal_pattern(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def read_lookup(
    spark: SparkSession, path: str, fmt: str = "csv", schema: StructType | str | None = None
) -> DataFrame:
    """An analyst lookup exported as CSV (with a header row), JSON or Parquet."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("ignoreLeadingWhiteSpace", "true").option(
            "ignoreTrailingWhiteSpace", "true"
        )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def class_dimension(spark: SparkSession, classes: Mapping[str, Sequence[int]], purpose: str) -> DataFrame:
    """A vehicle-class lookup from ``{class: [vehicle types]}``; classes may
    share types (a type then belongs to several classes)."""
    schema = StructType(
        [
            StructField("veh_cls_res", StringType(), False),
            StructField("veh_type", IntegerType(), False),
            StructField("purpose", StringType(), False),
        ]
    )
    rows = [(cls, int(t), purpose) for cls, types in classes.items() for t in types]
    return spark.createDataFrame(rows, schema)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns by the export header rule (``VEHS(ALL)`` -> ``vehs_all``).

    The rule is a Column expression; it runs over the column names (a tiny
    one-column frame) so that names and header fields are normalized alike."""
    spark = df.sparkSession
    names = spark.createDataFrame([(i, c) for i, c in enumerate(df.columns)], "i int, c string")
    mapped = [r["n"] for r in names.select("i", normalize_column_name("c").alias("n")).orderBy("i").collect()]
    return df.toDF(*mapped)
