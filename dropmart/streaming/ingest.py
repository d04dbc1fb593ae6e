"""Stream export files into the six normalized tables.

The export folder is read as a file stream with the declared 25-column
schema, by two streaming queries with their own checkpoints:

* order lines are appended as exported, repeats included, to a Parquet file
  sink. The sink commits each micro-batch in its metadata log and readers
  list only committed files, so after a stop, even during a write, a restart
  from the checkpoint replays the unfinished batch and every exported line
  ends up in the sink exactly as often as it was exported;
* the five entity tables (users, drivers, store, item, orders) come from one
  deduplicating query. Each export row is unpivoted into one tagged row per
  entity it names, in a single scan, and Spark's streaming deduplication
  drops every tagged row seen before, across micro-batches, from one state
  store. No watermark is set: late rows are kept however late. Each
  micro-batch's new rows go to ``<table>/batch_id=<n>``, replaced whole when
  a batch is replayed, so every distinct row is stored once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dropmart.schemas import (
    DEDUPLICATED_TABLES,
    EXPORT_SCHEMA,
    LOAD_KEYS,
    NORMALIZED_SCHEMAS,
    NORMALIZED_TABLES,
)
from dropmart.sources.storage import write_table

BATCH_COLUMN = "batch_id"
ENTITY_COLUMN = "entity"
# Every column any entity table has, in export order; one tagged row fills
# only its own entity's columns.
ENTITY_COLUMNS = [
    f.name for f in EXPORT_SCHEMA.fields if any(f.name in NORMALIZED_SCHEMAS[t].fieldNames() for t in DEDUPLICATED_TABLES)
]


def read_export_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The export folder as a stream of its 25 load columns, declared types."""
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _keys_present(name: str):
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in LOAD_KEYS[name]])


def order_lines_stream(export: DataFrame) -> DataFrame:
    """Order lines of a streaming export: rows with both ids, not deduplicated."""
    return export.where(_keys_present("order_item")).select(*NORMALIZED_SCHEMAS["order_item"].fieldNames())


def entity_stream(export: DataFrame, tables: tuple[str, ...]) -> DataFrame:
    """Tagged entity rows of a streaming export, each distinct row kept once across micro-batches."""
    tagged = []
    for name in tables:
        own = NORMALIZED_SCHEMAS[name].fieldNames()
        tagged.append(
            F.when(
                _keys_present(name),
                F.struct(
                    F.lit(name).alias(ENTITY_COLUMN),
                    *[
                        (F.col(c) if c in own else F.lit(None)).cast(EXPORT_SCHEMA[c].dataType).alias(c)
                        for c in ENTITY_COLUMNS
                    ],
                ),
            )
        )
    rows = export.select(F.inline(F.filter(F.array(*tagged), lambda r: r.isNotNull())))
    return rows.dropDuplicates()


def _write_entities(batch: DataFrame, batch_id: int, target: str, tables: tuple[str, ...]) -> None:
    batch = batch.persist()
    try:
        for name in tables:
            columns = NORMALIZED_SCHEMAS[name].fieldNames()
            rows = batch.where(F.col(ENTITY_COLUMN) == name).select(*columns)
            write_table(rows, f"{target.rstrip('/')}/{name}/{BATCH_COLUMN}={batch_id}")
    finally:
        batch.unpersist()


def _triggered(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_normalized_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    tables: tuple[str, ...] = NORMALIZED_TABLES,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> dict[str, StreamingQuery]:
    """Start the streams that keep ``target/<table>`` current for the given tables.

    Returns the started queries: ``order_item`` for the lines and
    ``entities`` for the deduplicated entity tables. With ``available_now``
    they process every file present and stop; otherwise they run on
    ``processing_time`` until stopped. Progress is kept under
    ``checkpoint/<query>``, so a later start resumes where the last one
    stopped.
    """
    export = read_export_stream(spark, source, max_files_per_trigger)
    root = target.rstrip("/")
    started = {}
    if "order_item" in tables:
        writer = (
            order_lines_stream(export)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/order_item")
        )
        started["order_item"] = _triggered(writer, available_now, processing_time).start(f"{root}/order_item")
    entities = tuple(t for t in tables if t in DEDUPLICATED_TABLES)
    if entities:
        writer = (
            entity_stream(export, entities)
            .writeStream.outputMode("append")
            .foreachBatch(lambda batch, batch_id: _write_entities(batch, batch_id, root, entities))
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/entities")
        )
        started["entities"] = _triggered(writer, available_now, processing_time).start()
    return started


def await_all(queries: dict[str, StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait for every query to finish, raising the first query failure."""
    for q in queries.values():
        if timeout_seconds is None:
            q.awaitTermination()
        else:
            q.awaitTermination(timeout_seconds)
        if q.exception() is not None:
            raise q.exception()


def read_sink(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A normalized table as the streams stored it."""
    schema = NORMALIZED_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/{name}").select(*schema.fieldNames())
