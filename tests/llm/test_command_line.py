"""Tests for the training-data query CLI."""

import pytest

from newsloom.llm.__main__ import main


def test_cli_lists_queries_and_writes_query_output(spark, small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out
    main(["texts_without_boilerplate", small_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 200
