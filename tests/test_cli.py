"""Tests for the command-line interface."""

import pytest

from squadbook.cli import main
from tests.five_managers import build_feed_rows
from tests.support import collect_sorted_rows, write_data_dir


def test_loads_feeds_and_writes_report_end_to_end(spark, tmp_path, capsys):
    feeds_dir = write_data_dir(tmp_path / "feeds", build_feed_rows())

    def run_cli(*arguments):
        main([*arguments, "--store", str(tmp_path / "store"), "--feeds", feeds_dir])

    run_cli("load-managers")
    run_cli("load-dimensions")
    run_cli("load-gameweeks", "--gameweeks", "1", "2")
    run_cli(
        "season-standings",
        "--current-gameweek",
        "2",
        "--output",
        str(tmp_path / "season"),
    )
    report_df = spark.read.parquet(str(tmp_path / "season"))
    assert collect_sorted_rows(report_df.select("total")) == [
        (23,),
        (23,),
        (36,),
        (None,),
    ]
    run_cli("captain-summary", "--gameweek", "2")
    assert "triple" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["load-managers"], "needs --feeds"),
        (["gameweek-standings"], "required: --gameweek"),
        (["gameweek-standings", "--gameweek", "last"], "invalid int"),
        (["points-means"], "no store"),
    ],
)
def test_usage_errors_are_reported_before_execution(
    spark, tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main([*arguments, "--store", str(tmp_path)])
    assert complaint in capsys.readouterr().err
