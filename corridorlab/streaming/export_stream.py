"""Continuous ingestion of record files (``.rsr``, ``.mer``) as they arrive.

A landing folder receives export lines as Parquet files.  A delivery of an export
file (its lines sharing ``file_name`` and ``arrived_at``) may land in several of
them, in any order.  A Structured Streaming query picks up new landing files and
hands each micro-batch to ``ingest_batch``, which

1. keeps, per export file, the latest delivery in the batch, and drops it if an
   earlier batch stored a newer one;
2. looks for the headers of these deliveries.  Data lines can look like a header,
   so one counts only when every line before it has arrived too; until then a
   delivery's lines wait under ``waiting/batch_id=N``;
3. parses the lines whose header is known, those that waited included (typing,
   quarantine), and writes them under ``rows/batch_id=N``, with new headers under
   ``headers/batch_id=N`` and the deliveries it took under
   ``deliveries/batch_id=N``, overwriting only batch ``N``'s partitions.

Because a batch only ever replaces its own partitions and reads state from
earlier batches only, re-running a batch after a failure gives the same
table, and the streaming checkpoint makes a stop and restart resume at the
first unfinished batch: no delivery is lost or repeated.  Readers resolve
the upsert: the current rows of a file are those of its latest stored
delivery, so a redelivered file replaces all rows of its earlier delivery,
and a late-arriving older delivery never overrides a newer one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from corridorlab.functions.text import file_kind
from corridorlab.sources import exports as ex
from corridorlab.sources.sinks import replace_partitions

EXPORT_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("arrived_at", TimestampNTZType()),
    ]
)


_HEADER_SCHEMA = (
    "file_name string, arrived_at timestamp_ntz, kind string, header_line_no bigint, raw_names array<string>, names array<string>"
)
_DELIVERY_SCHEMA = "file_name string, arrived_at timestamp_ntz"
_DELIVERY = ["file_name", "arrived_at"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _stored(spark: SparkSession, path: str, schema: str | StructType, upto: int | None = None) -> DataFrame:
    """What batches before ``upto`` stored, or all; empty before the first."""
    rows = _read_or_none(spark, path)
    if rows is None:
        return spark.createDataFrame([], schema)
    return (rows if upto is None else rows.where(F.col("batch_id") < upto)).drop("batch_id")


def _new_deliveries(lines: DataFrame, path: str, batch_id: int) -> DataFrame:
    """``(file_name, arrived_at)`` of each file's newest delivery in the batch,
    unless an earlier batch stored a newer one.  Only batches before
    ``batch_id`` count, so re-running a batch sees the same state."""
    latest = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    stored = _stored(lines.sparkSession, path, _DELIVERY_SCHEMA, batch_id)
    before = stored.groupBy(F.col("file_name").alias("_sf")).agg(F.max("arrived_at").alias("_sa"))
    return (
        latest.join(before, F.col("file_name") == F.col("_sf"), "left")
        .where(F.col("_sa").isNull() | (F.col("arrived_at") >= F.col("_sa")))
        .select(*_DELIVERY)
    )


def _ready_lines(lines: DataFrame, batch_id: int, target: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """The lines of a batch that can be parsed now, cleaned, and their headers.
    Stores the batch's new headers, waiting lines and deliveries."""
    spark, schema = lines.sparkSession, EXPORT_LINE_SCHEMA
    state = f"{target}/{kind}"
    lines = lines.select(*schema.fieldNames()).where(file_kind(F.col("file_name")) == kind)
    latest = _new_deliveries(lines, f"{state}/deliveries", batch_id)
    taken = lines.join(latest, _DELIVERY, "left_semi")
    known = _stored(spark, f"{state}/headers", _HEADER_SCHEMA, batch_id)
    unread = latest.join(known, _DELIVERY, "left_anti")
    waited = _stored(spark, f"{state}/waiting", schema, batch_id).join(unread, _DELIVERY, "left_semi")
    # A header is certain once all lines up to it are there.
    begun = taken.join(unread, _DELIVERY, "left_semi").unionByName(waited)
    found = ex.headers(ex.cleaned(begun)).join(unread, "file_name")
    first = found.select(*_DELIVERY, "header_line_no")
    complete = (
        begun.join(first, _DELIVERY)
        .where(F.col("line_no") <= F.col("header_line_no"))
        .groupBy(*_DELIVERY, "header_line_no")
        .agg(F.count_distinct("line_no").alias("_lines"))
        .where(F.col("_lines") == F.col("header_line_no"))
    )
    new = found.join(complete, _DELIVERY, "left_semi").withColumn("batch_id", F.lit(batch_id))
    replace_partitions(new, f"{state}/headers", ["batch_id"])
    headers = _stored(spark, f"{state}/headers", _HEADER_SCHEMA, batch_id + 1).join(latest, _DELIVERY, "left_semi")
    waiting = taken.join(headers, _DELIVERY, "left_anti").withColumn("batch_id", F.lit(batch_id))
    replace_partitions(waiting, f"{state}/waiting", ["batch_id"])
    replace_partitions(latest.withColumn("batch_id", F.lit(batch_id)), f"{state}/deliveries", ["batch_id"])
    return ex.cleaned(taken.unionByName(waited)), headers


def _current_deliveries(spark: SparkSession, target: str, kind: str) -> DataFrame:
    """Each file's newest stored delivery."""
    stored = _stored(spark, f"{target}/{kind}/deliveries", _DELIVERY_SCHEMA)
    return stored.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))


def ingest_batch(batch: DataFrame, batch_id: int, target: str, layout: ex.RecordLayout) -> None:
    """Parse one micro-batch of export lines and store it as batch ``batch_id``."""
    parsed = ex.record_lines(*_ready_lines(batch, batch_id, target, layout.kind), layout)
    with_delivery = parsed.withColumn("raw_line", F.when(~F.col("valid"), F.col("raw_line")))
    replace_partitions(with_delivery.withColumn("batch_id", F.lit(batch_id)), f"{target}/{layout.kind}/rows", ["batch_id", "valid"])


def start_record_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    layout: ex.RecordLayout,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming ingest of one record kind from ``landing`` into
    ``target``; progress is kept in ``checkpoint`` (shared storage)."""
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(landing)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, target, layout))
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest_{layout.kind}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _current(spark: SparkSession, target: str, valid: bool, layout: ex.RecordLayout) -> DataFrame:
    columns = {"file_name": "string", "line_no": "bigint", "run_no": "int"} | dict(layout.output)
    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items()) + ", raw_line string, valid boolean, arrived_at timestamp_ntz"
    rows = _stored(spark, f"{target}/{layout.kind}/rows", schema).where(F.col("valid") == F.lit(valid))
    picked = rows.join(_current_deliveries(spark, target, layout.kind), _DELIVERY, "left_semi")
    return picked.select(*columns) if valid else picked.select("file_name", "line_no", F.col("raw_line").alias("line"))


def current_rows(spark: SparkSession, target: str, layout: ex.RecordLayout) -> DataFrame:
    """The ingested rows as of now: each file's latest stored delivery."""
    return _current(spark, target, True, layout)


def current_quarantine(spark: SparkSession, target: str, layout: ex.RecordLayout) -> DataFrame:
    """Unparsable lines of each file's latest stored delivery."""
    return _current(spark, target, False, layout)


def ingest_result_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Store one micro-batch of ``.att`` result lines as batch ``batch_id``, as
    field maps."""
    clean, headers = _ready_lines(batch, batch_id, target, "att")
    rows = ex.att_rows(clean, headers).join(headers.select(*_DELIVERY), "file_name")
    replace_partitions(rows.withColumn("batch_id", F.lit(batch_id)), f"{target}/att/rows", ["batch_id"])


def start_result_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming ingest of ``.att`` result files from ``landing``."""
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda df, bid: ingest_result_batch(df, bid, target))
        .option("checkpointLocation", checkpoint)
        .queryName("ingest_att")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_result_rows(spark: SparkSession, target: str) -> DataFrame:
    """``(file_name, line_no, fields)`` of each result file's newest stored
    delivery."""
    schema = "file_name string, line_no bigint, fields map<string, string>, arrived_at timestamp_ntz"
    rows = _stored(spark, f"{target}/att/rows", schema)
    return rows.join(_current_deliveries(spark, target, "att"), _DELIVERY, "left_semi").select("file_name", "line_no", "fields")


def current_result_headers(spark: SparkSession, target: str) -> DataFrame:
    """Headers of each result file's newest stored delivery, in the shape
    ``corridorlab.sources.exports.typed_results`` reads."""
    headers = _stored(spark, f"{target}/att/headers", _HEADER_SCHEMA)
    return headers.join(_current_deliveries(spark, target, "att"), _DELIVERY, "left_semi").drop("arrived_at")
