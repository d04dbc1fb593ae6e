"""The command line runs the batch jobs against a folder the test writes."""

from __future__ import annotations

from dropmart.__main__ import main
from edge_export import edge_export


def test_refresh_command_writes_all_tables(spark, scratch, capsys):
    export = f"{scratch}/export"
    edge_export(spark).write.parquet(export)
    main(["refresh", export, f"{scratch}/target"], spark=spark)
    out = capsys.readouterr().out
    for name in ("users", "drivers", "store", "item", "orders", "order_item", "mart_orders", "mart_items"):
        assert name in out
    assert spark.read.parquet(f"{scratch}/target/mart_orders").count() == 5


def test_incremental_command_initializes_and_refreshes(spark, scratch, capsys):
    export = f"{scratch}/export"
    edge_export(spark).write.parquet(export)
    loaded = f"{scratch}/loaded"
    main(["load", export, loaded], spark=spark)
    # The load's output uses the load's table names; expose them under the loaded-data names.
    for name, stored in {"orders": "order_header", "order_item": "order_line", "store": "store_address",
                         "item": "catalog_item", "users": "customer_phone", "drivers": "courier_phone"}.items():
        spark.read.parquet(f"{loaded}/{name}").write.parquet(f"{scratch}/folder/{stored}.parquet")
    main(["incremental", export, f"{scratch}/state", "--init", f"{scratch}/folder"], spark=spark)
    assert "mart_orders_rows" in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch}/state/mart_orders").count() == 5
