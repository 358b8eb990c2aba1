"""Tests for raw file imports and the command-line interface."""

import pandas as pd
import pytest

from flowsieve import cli
from flowsieve.schema import TABLE_SCHEMAS
from flowsieve.sources import raw
from flowsieve.sources.captures import CAPTURE_COLUMNS
from tests.support import make_flow, settings


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "long.csv": [f"{i},{'x' * (i % 17)}\r" for i in range(3000)],
        "short.csv": ["a", "", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = sorted(raw.read_capture_files(spark, str(tmp_path)).collect())
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert [
        (path.rsplit("/")[-1], line_no, line) for path, line_no, line in actual
    ] == expected


@pytest.mark.parametrize(
    "table, text, rows",
    [
        ("capture_lines", "id,dur\n\n1,2\n", 3),
        ("uploads", "dur\n1\n2\n", 1),
        ("requests", '{"dur": 1}\n\n{}\n', 2),
        ("response_policy", 'family,severity,action\nDoS,HIGH,"Cut, then block"\n', 1),
    ],
)
def test_imported_table_matches_declared_schema(spark, tmp_path, table, text, rows):
    (tmp_path / "loose.txt").write_text(text)
    cli.main(
        ["import", table, str(tmp_path / "loose.txt"), "--data-dir", str(tmp_path)]
    )
    imported = spark.read.parquet(str(tmp_path / f"{table}.parquet"))
    assert ", ".join(map(" ".join, imported.dtypes)) == TABLE_SCHEMAS[table]
    assert imported.count() == rows


def test_ingests_train_and_test_csvs_into_flows_table(spark, tmp_path, out_dir):
    (tmp_path / "captures").mkdir()
    for name, classes in (
        ("training-set.csv", ["Normal", "DoS", "DoS"]),
        ("testing-set.csv", ["Normal"]),
    ):
        rows = pd.DataFrame(
            [make_flow(i, attack_cat) for i, attack_cat in enumerate(classes, 1)]
        )
        rows[list(CAPTURE_COLUMNS)].to_csv(
            tmp_path / "captures" / name, index=False, encoding="utf-8-sig"
        )
    data_dir_args = ["--data-dir", str(tmp_path)]
    cli.main(["import", "capture_lines", str(tmp_path / "captures"), *data_dir_args])
    cli.main(["stage", "ingest", *data_dir_args, "--out-dir", out_dir])
    cli.main(["import", "flows", out_dir, *data_dir_args])
    flows = spark.read.parquet(str(tmp_path / "flows.parquet"))
    assert ", ".join(map(" ".join, flows.dtypes)) == TABLE_SCHEMAS["flows"]
    assert dict(
        flows.dropDuplicates(["id"]).groupBy("source_set").count().collect()
    ) == {"training": 3, "testing": 1}


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.find_jobs()) and all(
        line.endswith(".") for line in lines
    )


def test_rejects_streaming_option_for_batch_job(spark, small_dir):
    with pytest.raises(SystemExit, match="volume_skew is not a streaming job"):
        cli.main(["run", "volume_skew", "--data-dir", small_dir, "--max-files", "1"])
