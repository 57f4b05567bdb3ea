from pathlib import Path

import pytest

from cardwarden.cli import main
from cardwarden.registry import get_all_queries
from cardwarden.terminals.sql import CURRENT_TERMINALS
from tests.support.compare import assert_matches_sql, connect


def test_all_queries_are_listed_and_documented(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.strip().split(": ", 1)
        for line in capsys.readouterr().out.splitlines()
        if ": " in line
    )
    assert list(descriptions) == list(get_all_queries()) and all(descriptions.values())
    docs = (Path(__file__).parent.parent / "docs/queries.md").read_text()
    assert [
        name
        for name, description in descriptions.items()
        if f"| `{name}` | {description} |" not in docs
    ] == []


def test_query_writes_result_to_output_path(spark, hostile_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "current_terminals",
                "--data",
                hostile_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), connect(hostile_dir), CURRENT_TERMINALS
    )


def test_query_uses_given_run_date_and_requires_training_cutoff(
    spark, hostile_dir, capsys
):
    assert (
        main(
            [
                "query",
                "fraud_expired_account",
                "--data",
                hostile_dir,
                "--run-date",
                "05062031",
            ]
        )
        == 0
    )
    assert "2031-06-05 23:59:59" in capsys.readouterr().out
    assert main(["query", "reject_risk_model", "--data", hostile_dir]) == 1
    assert "needs --train-before" in capsys.readouterr().err


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    dir_args = [
        f"--{name}={tmp_path / name}"
        for name in ("warehouse", "inbox", "archive", "masters")
    ]
    with pytest.raises(SystemExit):
        main(["run", "31022024", *dir_args])
    assert "not a calendar date" in capsys.readouterr().err
    assert main(["run", "01032024", *dir_args]) == 1
    assert "has no transactions_01032024.txt" in capsys.readouterr().err
    assert main(["sql", "SHOW TABLES", dir_args[0]]) == 1
    assert "no warehouse" in capsys.readouterr().err
