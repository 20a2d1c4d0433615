"""End-to-end CLI tests, from ingesting raw files to writing results."""

import shutil

import pandas as pd

from banktremor import plans
from banktremor.cli import main


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == plans.__all__
    assert all(line.endswith(".") for line in lines)


def test_load_then_run(spark, tmp_path):
    csv_lines = [
        "STNAME,YEAR,ASSET,NETINC",
        "Oak,2019,100,2",
        "Oak,2020,100,1",
        "Elm,2019,100,1",
        "Elm,2020,1,1",
    ]
    (tmp_path / "figures.csv").write_text("\n".join(csv_lines))
    table_args = ["--tables", str(tmp_path / "tables")]
    assert (
        main(
            ["load", "fundamentals", str(tmp_path / "figures.csv"), *table_args], spark
        )
        == 0
    )
    save_args = ["--out", str(tmp_path), "--save", "parquet"]
    assert (
        main(["run", "rule_watchlists", *table_args, *save_args, "--set", "k=1"], spark)
        == 0
    )
    assert list(
        pd.read_parquet(tmp_path / "results" / "rule_watchlists.parquet").stname
    ) == ["Elm"]


def test_build_twice_then_evaluate(spark, odd_tables, tmp_path):
    path_args = ["--tables", odd_tables, "--out", str(tmp_path)]
    assert (
        main(
            ["run", "sentiment_model_training", "stress_panel_build", *path_args], spark
        )
        == 0
    )
    rerun_args = ["--model", str(tmp_path), "--overwrite"]
    assert (
        main(
            [
                "run",
                "stress_panel_build",
                "holdout_evaluation",
                *path_args,
                *rerun_args,
            ],
            spark,
        )
        == 0
    )
    assert (
        not pd.read_parquet(tmp_path / "area_year_panel.parquet")
        .duplicated(["stname", "year"])
        .any()
    )
    assert (tmp_path / "holdout_evaluation.csv" / "_SUCCESS").exists()


def test_stream_processes_inbox_files(spark, odd_tables, tmp_path, capsys):
    (tmp_path / "headlines").mkdir()
    shutil.copy(f"{odd_tables}/headlines.parquet", tmp_path / "headlines")
    path_args = [
        "--inbox",
        str(tmp_path),
        "--tables",
        odd_tables,
        "--out",
        str(tmp_path / "job"),
    ]
    assert main(["stream", "regulatory-feed", *path_args], spark) == 0
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_errors_are_reported_on_stderr(spark, odd_tables, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "ranked_stress_table",
                "--tables",
                odd_tables,
                "--out",
                str(tmp_path),
            ],
            spark,
        )
        == 1
    )
    assert "run the job that writes it first" in capsys.readouterr().err
    assert (
        main(["run", "labeled_panel", "--tables", odd_tables, "--set", "k=1"], spark)
        == 1
    )
    assert "parameter named k" in capsys.readouterr().err
