import inspect

import pytest
from tests.support.tables import make_delivery, post, write_landing_files
from topicloom import cli
from topicloom.model.store import ModelStore
from topicloom.sources.parquet import read_parquet

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("command", cli.JOBS)
def test_help_shows_job_docstring(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert inspect.getdoc(cli.JOBS[command]).split()[0] in capsys.readouterr().out


def test_options_are_passed_to_model_settings(spark, corpus_data, at):
    options = [
        "--top-tags",
        "2",
        "--max-iterations",
        "2",
        "--whole-posts",
        "--show",
        "0",
    ]
    cli.main(["train", corpus_data, at("model"), *options])
    model = ModelStore(spark, at("model")).load()
    assert (len(model.labels), model.classifier.getMaxIter()) == (2, 2)


def test_daily_job_prints_report(capsys, model_folder, at):
    landing_dir = write_landing_files(
        at("landing"), [make_delivery(1, post(1, "rook pawn gambit"))]
    )
    cli.main(["daily", landing_dir, at("lake"), model_folder, at("report")])
    assert "chess" in capsys.readouterr().out


def test_expected_error_exits_with_one_line_message(corpus_data, model_folder):
    with pytest.raises(SystemExit, match="^topicloom train: .* is in use"):
        cli.main(["train", corpus_data, model_folder])
