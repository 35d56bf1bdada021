import pytest

from tiffin.llm.__main__ import main


def test_cli_lists_and_runs_jobs_by_name(spark, data_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out

    main(
        [
            "token_lengths",
            "--tables",
            f"{data_dir}/sf0.001",
            "--to",
            str(tmp_path / "lengths"),
        ],
        spark,
    )
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert spark.read.parquet(str(tmp_path / "lengths")).count() == docs.count()
