"""End-to-end CLI tests, from a source database to reports and back to a database."""

import json
from decimal import Decimal

import pytest

from salescube.cli import main
from salescube.sources.schemas import SALE_RECORDS
from tests.comparison import rows
from tests.shops import build_minimal_dataset, write_rows


def test_run_applies_settings_and_rejects_unknown_keys(spark, corner, tmp_path):
    grouping = f"grouping={json.dumps(['year'])}"
    main(
        [
            "run",
            "cuboid_on_demand",
            "--source",
            corner,
            "--set",
            grouping,
            "--output",
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (2024, 1, Decimal("1.01")),
        (2025, 6, Decimal("311.01")),
    ]
    with pytest.raises(SystemExit, match="has no setting colour"):
        main(["run", "grand_total", "--source", corner, "--set", "colour=red"], spark)


def test_stream_processes_available_files(spark, corner, tmp_path, capsys):
    write_rows(
        tmp_path / "sale_records" / "first.parquet",
        SALE_RECORDS,
        build_minimal_dataset()["sale_records"],
    )
    main(
        [
            "stream",
            "cube",
            str(tmp_path),
            "--source",
            corner,
            "--target",
            f"{tmp_path}/cube",
            "--show",
            "200",
        ],
        spark,
    )
    assert "312.01" in capsys.readouterr().out


def test_unused_lists_superseded_directories(spark, corner, tmp_path, capsys):
    for _ in range(2):
        main(
            [
                "run",
                "load_sale_feed",
                "--source",
                corner,
                "--set",
                f"target={tmp_path}",
            ],
            spark,
        )
    capsys.readouterr()
    main(["unused", "--target", str(tmp_path)], spark)
    assert ["write=v1-" in path for path in capsys.readouterr().out.split()] == [
        True,
        True,
    ]
