"""End-to-end CLI tests, from daily extract files to reports. All input files are synthetic."""

import pytest

from tallyhouse import Policy, Thresholds
from tallyhouse.cli import main
from tallyhouse.queries.audit import unresolved_alerts
from tallyhouse.schema import feeds, tables
from tests.builders import cost, write_feeds, rows

LINES = {
    feeds.TRANSACTIONS: [
        "TXN1,01/04/2026,S1, a ,2,10.00,0,,cash",
        "TXN2,2026-04-01,S1,A,two,1,1,,",
    ],
    feeds.MOVEMENTS: ['M1,2026-04-01,A,S1,receipt,50,PO1,"opening, counted"'],
    feeds.COSTS: ["A,V1,4.0,NZD,each,2026-04-01 02:00:00"],
    feeds.SNAPSHOTS: ["2026-04-01,A,S1,30,ERP,2026-04-01 23:55:00"],
    feeds.STORES: ["S1,Quay,North,Physical,True,S1,2015-03-01"],
}


def test_streamed_tables_can_be_listed_and_checked(spark, warehouse, tmp_path, capsys):
    folder = warehouse.root.uri
    source = write_feeds(spark, tmp_path / "feeds", costs=[cost("A", 1)])

    assert main(["init", folder]) == 0
    assert main(["stream", folder, "costs", "--feeds", source.folder]) == 0
    assert main(["check", folder]) == 0
    assert main(["tables", folder]) == 0
    assert "|warehouse|dim_product_cost|2|" in capsys.readouterr().out.replace(" ", "")
    assert main(["tables", folder, "--layers"]) == 0
    assert "|warehouse|8|2|367|" in capsys.readouterr().out.replace(" ", "")
    assert main(["unused", folder]) == 0
    assert "dim_product_cost/load=1-" in capsys.readouterr().out


def test_settings_persist_and_queries_accept_arguments(
    spark, warehouse, tmp_path, capsys
):
    folder = warehouse.root.uri
    source = write_feeds(spark, tmp_path / "feeds")
    load_cmd = ["query", "date_dim_load", source.folder, "--into", folder]

    assert (
        main([*load_cmd, "--arg", "start", "2027-01-01", "--arg", "end", "2027-01-02"])
        == 0
    )
    assert (
        main([*load_cmd, "--arg", "start", "soon"])
        == main([*load_cmd, "--arg", "x", "1"])
        == 1
    )
    assert main(["init", folder, "--alert-units", "9"]) == 0
    assert main(["replay", folder, "--scope-days", "30"]) == 0
    assert main(["compact", folder]) == 0

    assert "fact_sales: 0 files, now 0" in capsys.readouterr().out
    assert rows(warehouse.read(tables.DIM_DATE), "date_key") == [20270101, 20270102]
    assert warehouse.snapshot().policy == Policy(
        thresholds=Thresholds(units=9), scope_days=30
    )


def test_failures_return_exit_code_one(spark, warehouse, tmp_path):
    folder = warehouse.root.uri
    source = write_feeds(spark, tmp_path / "feeds", costs=[cost("A", 1)])
    missing_extract_args = [
        "--files",
        str(tmp_path),
        "--drop",
        "2026-04-01",
        "--wait",
        "0",
    ]

    assert main(["check", folder]) == 1
    assert main(["query", "no_such_report", folder]) == 1
    assert main(["extracts", folder, *missing_extract_args]) == 1
    assert main(["backfill", folder, "--feeds", source.folder]) == 1
    assert main(["daily", folder, "--feeds", source.folder]) == 1
