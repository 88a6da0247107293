from pathlib import Path

import pytest

from marketloom.catalog import get_all_queries
from marketloom.cli import main
from tests.support.compare import read_exported_records
from tests.support.marketplace import item, order, write_exports, write_tables


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()


@pytest.mark.parametrize("document", ["README.md", "docs/queries.md"])
def test_every_query_is_documented(document):
    text = (Path(__file__).parents[1] / document).read_text(encoding="utf-8")
    assert [name for name in get_all_queries() if f"`{name}`" not in text] == []


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_query"], "invalid choice"),
        (["purchase_heatmap", "--month", "2018-01"], "takes no --month"),
    ],
)
def test_run_rejects_invalid_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data-dir", "nowhere"])
    assert complaint in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_loads_csv_builds_warehouse_and_runs_sql(tmp_path, capsys):
    source_dir = write_tables(
        tmp_path / "source",
        raw_orders=[order("o1")],
        raw_order_items=[item("o1", "12.50")],
    )
    raw_dir = f"{tmp_path}/raw"
    warehouse_dir = f"{tmp_path}/warehouse"
    main(
        [
            "load",
            "--csv-dir",
            write_exports(tmp_path, source_dir),
            "--output-dir",
            raw_dir,
        ]
    )
    assert "EMPTY - CHECK IMPORT" in capsys.readouterr().out

    main(
        ["run", "build_warehouse", "--data-dir", raw_dir, "--output-dir", warehouse_dir]
    )
    dir_args = [
        "--warehouse-dir",
        warehouse_dir,
        "--data-dir",
        raw_dir,
        "--export-dir",
        str(tmp_path),
    ]
    main(
        [
            "sql",
            "SELECT gmv, price FROM vw_order_metrics JOIN raw_order_items USING (order_id)",
            *dir_args,
        ]
    )
    assert read_exported_records(tmp_path, "sql") == [
        ("gmv", "price"),
        ("12.50", "12.50"),
    ]


@pytest.mark.usefixtures("spark")
def test_end_to_end_publishes_reports_from_landing_dir(tmp_path):
    (tmp_path / "landing/raw_orders").mkdir(parents=True)
    # The second record is deliberately corrupted.
    (tmp_path / "landing/raw_orders/monday.csv").write_text(
        "header\no1,,shipped,,,,,\no2,too short\n"
    )
    main(
        [
            "end-to-end",
            "--landing-dir",
            f"{tmp_path}/landing",
            "--output-dir",
            f"{tmp_path}/out",
        ]
    )
    assert read_exported_records(tmp_path / "out/reports", "order_status_counts")[
        1:
    ] == [("shipped", "1")]
