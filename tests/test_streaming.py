"""Streams of export files: cross-batch deduplication, late rows, restarts and marts."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from dropmart.operators import marts
from dropmart.operators.normalize import normalize
from dropmart.plans.incremental import read_day_partitioned
from dropmart.schemas import EXPORT_SCHEMA, NORMALIZED_SCHEMAS
from dropmart.sources.tables import Tables
from dropmart.streaming import marts as streaming_marts
from dropmart.streaming.ingest import await_all, read_sink, start_normalized_stream
from dropmart.streaming.marts import start_mart_stream
from edge_export import export_rows, rows_of


def _files(spark, source, groups):
    """Write each group of export rows as its own file in ``source``, in order."""
    for rows in groups:
        spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def _groups():
    rows = export_rows()
    # The second file repeats order 1's rows and a late row for a day long past
    # (order 3 finished again); the third re-sends order 4's rows.
    late = rows[3][:7] + (datetime(2024, 12, 1, 10, 0),) + rows[3][8:]
    return [rows[:6], rows[:2] + [late] + rows[6:9], rows[9:] + rows[4:6]]


def _whole(spark):
    return spark.createDataFrame([r for g in _groups() for r in g], EXPORT_SCHEMA)


def test_ingest_deduplicates_across_micro_batches(spark, scratch):
    source, target, checkpoint = f"{scratch}/source", f"{scratch}/tables", f"{scratch}/checkpoint"
    _files(spark, source, _groups())
    await_all(start_normalized_stream(spark, source, target, checkpoint, max_files_per_trigger=1))
    expected = normalize(_whole(spark))
    for name in ("orders", "users", "drivers", "store", "item", "order_item"):
        assert Counter(read_sink(spark, target, name).collect()) == Counter(expected[name].collect()), name


def test_restart_resumes_without_loss_or_duplicates(spark, scratch):
    source, target, checkpoint = f"{scratch}/source", f"{scratch}/tables", f"{scratch}/checkpoint"
    groups = _groups()
    tables = ("order_item", "orders")
    _files(spark, source, groups[:1])
    await_all(start_normalized_stream(spark, source, target, checkpoint, tables))
    _files(spark, source, groups[1:])
    # Later starts over the same checkpoints read only the new files, and the
    # header deduplication remembers the headers of the first start.
    await_all(start_normalized_stream(spark, source, target, checkpoint, tables, max_files_per_trigger=1))
    await_all(start_normalized_stream(spark, source, target, checkpoint, tables))
    expected = normalize(_whole(spark))
    for name in tables:
        assert Counter(read_sink(spark, target, name).collect()) == Counter(expected[name].collect()), name


@pytest.mark.parametrize("range_ids", [1, streaming_marts.RANGE_IDS])
def test_streamed_marts_equal_batch_marts(spark, scratch, monkeypatch, range_ids):
    monkeypatch.setattr(streaming_marts, "RANGE_IDS", range_ids)
    source, target, checkpoint = f"{scratch}/source", f"{scratch}/marts", f"{scratch}/checkpoint"
    _files(spark, source, _groups())
    query = start_mart_stream(spark, source, target, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()
    assert query.exception() is None
    t = normalize(_whole(spark))
    tables = Tables(orders=t["orders"], order_item=t["order_item"], store=t["store"], item=t["item"])
    assert rows_of(read_day_partitioned(spark, f"{target}/mart_orders")) == rows_of(marts.mart_orders(tables))
    assert rows_of(read_day_partitioned(spark, f"{target}/mart_items", "mart_items")) == rows_of(
        marts.mart_items(tables)
    )


def test_a_batch_reads_only_the_orders_it_can_change(spark, scratch, monkeypatch):
    monkeypatch.setattr(streaming_marts, "RANGE_IDS", 1)
    read, staged_tables = [], streaming_marts.staged_tables
    monkeypatch.setattr(streaming_marts, "staged_tables", lambda *args: read.append(args[2]) or staged_tables(*args))
    row = dict.fromkeys(EXPORT_SCHEMA.fieldNames())
    for number in range(3):
        # Two orders a day, all of one item and at one store.
        rows = [row | {"order_id": order, "store_id": 1, "item_id": 7, "created_at": datetime(2025, 1, 1 + order // 2)} for order in (2 * number, 2 * number + 1)]
        batch = spark.createDataFrame([tuple(r.values()) for r in rows], EXPORT_SCHEMA)
        streaming_marts.process_batch(spark, batch, number, scratch)
    assert read == [[0, 1], [0, 1], [2, 3], [2, 3], [4, 5], [4, 5]]


def test_marts_stage_a_header_that_comes_in_several_batches_once(spark, scratch):
    source, target = f"{scratch}/source", f"{scratch}/marts"
    _files(spark, source, _groups())
    start_mart_stream(spark, source, target, f"{scratch}/checkpoint", ("mart_orders",), max_files_per_trigger=1).awaitTermination()
    schema = NORMALIZED_SCHEMAS["orders"]
    staged = spark.read.schema(schema).parquet(f"{target}/staged/orders").select(*schema.fieldNames())
    expected = normalize(_whole(spark))["orders"]
    assert Counter(staged.collect()) == Counter(expected.collect())
