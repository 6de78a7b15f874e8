import pytest

from fitloom.__main__ import main, discover_jobs
from tests.brute_force import column

AREAS = range(100)


@pytest.fixture
def run(spark, tmp_path):
    """Create ``inbox/Homes.csv`` in ``tmp_path`` and return a CLI runner that expands ``@`` to ``tmp_path``."""
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "Homes.csv").write_text(
        "area,age,cost\n" + "".join(f"{n},NA,{n * n}\n" for n in AREAS)
    )
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_ingest_prepare_train_and_score_end_to_end(spark, run, tmp_path):
    step_args = "--step impute fixed_value value=0 --step scale standard"
    model_args = "--model linear --regression --set degree=2 --train-share 0.6 --validation-share 0.2"
    input_args = "--input @work/table_fixed_value_standard"
    assert run("ingest --input @inbox --output @tables") == 0
    assert (
        run(
            f"prepare --input @tables --table homes_table --output @work --target cost {step_args}"
        )
        == 0
    )
    assert (
        run(
            f"train {input_args} --output @fit --target cost --features area,age {model_args}"
        )
        == 0
    )
    assert run(f"score {input_args} --output @scored --model @fit/model") == 0

    predictions = column(
        spark.read.parquet(str(tmp_path / "scored" / "predictions")), "prediction"
    )
    assert predictions == pytest.approx([n * n for n in AREAS], abs=1e-6)
    assert spark.read.parquet(
        str(tmp_path / "fit" / "validation_metrics")
    ).first().r2 == pytest.approx(1)


def test_invalid_input_prints_error_and_returns_exit_code_2(run, capsys):
    assert (
        run(
            "train --input @inbox/Homes.csv --output @fit --target cost --features area,age --model tree"
        )
        == 2
    )
    assert "age has missing values" in capsys.readouterr().err


def test_lists_all_builtin_jobs_with_descriptions(run, capsys):
    assert run("jobs") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == discover_jobs().keys()
        and "flowers" in descriptions["kmeans_segments"]
    )


def test_loads_valid_files_and_reports_malformed_files(spark, tmp_path, capsys):
    (tmp_path / "good.csv").write_bytes(b'n,note\n1,"a\nb"\n')
    (tmp_path / "bad.csv").write_bytes(b'n,note\n1,"a\n')
    assert (
        main(
            [
                "load",
                "--input",
                str(tmp_path / "*.csv"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out" / "records")).collect() == [
        ("good.csv", 0, "1", "a\nb")
    ]
    assert "never closed" in capsys.readouterr().out
