"""Tests for the command-line interface."""

import pytest

from eventlens.catalogue import QUERIES, plain_sql
from eventlens.cli import main
from eventlens.sources.tables import read_table
from tests.support import assert_matches_sql


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_run_writes_reports_and_result(spark, datasets, tmp_path, capsys):
    data_dir = datasets["odd"]
    assert (
        main(
            ["run", "north_star_report", "--input", data_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert "this_week" in capsys.readouterr().out
    for output, query in [
        ("result", "north_star_report"),
        ("wpau_daily", "wpau_daily"),
    ]:
        assert_matches_sql(
            read_table(spark, f"{tmp_path}/{output}"), data_dir, plain_sql(query)
        )


def test_run_accepts_only_options_supported_by_query(spark, datasets, capsys):
    options = ["--input", datasets["odd"], "--by", "channel"]
    assert main(["run", "funnel_by_dimension", *options]) == 0
    assert "organic" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "funnel_overall", *options])
    assert "takes no --by" in capsys.readouterr().err


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        main(
            [
                "refresh",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path),
                "--id",
                "a",
            ]
        )
        == 1
    )
    assert "shop_users not found" in capsys.readouterr().err
