"""Tests for the command-line interface."""

import inspect
import os
import shutil

import pytest

from demandlab import cli
from demandlab.errors import InputError
from demandlab.plans import preparation
from demandlab.queries.catalog import get_reports
from demandlab.queries.preparation import FEATURE_TABLE_SQL, PANEL_SQL
from tests.support import run_sql, to_pandas


def run_cli(command: str, **options) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return cli.main([*command.split(), *flags])


def test_every_required_parameter_has_an_option():
    for job in (*cli.JOBS.values(), *get_reports().values()):
        _, *parameters = inspect.signature(job).parameters.values()
        required = {p.name for p in parameters if p.default is inspect.Parameter.empty}
        assert required <= set(cli.OPTIONS), job.__name__


@pytest.mark.parametrize("command", ["", "report", "report series_holdout", *cli.JOBS])
def test_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        run_cli(f"{command} --help")
    assert "usage: demandlab" in capsys.readouterr().out


def test_pipeline_stages_read_upstream_outputs(spark, tiny_dir, tmp_path):
    panel_path, features_path, output_path = (
        tmp_path / name for name in ("panel", "features", "out")
    )
    assert (
        run_cli("prepare-panel", trips=f"{tiny_dir}/trips.parquet", panel=panel_path)
        == 0
    )
    assert run_cli("build-features", panel=panel_path, features=features_path) == 0
    assert (
        run_cli(
            "train-count-models --cutoff 2024-01-28T12",
            features=features_path,
            save_result=output_path,
        )
        == 0
    )
    is_train = run_sql(tiny_dir, FEATURE_TABLE_SQL).pickup_hour < "2024-01-28 12:00"
    metrics = to_pandas(spark.read.parquet(str(output_path)))
    assert (
        metrics[["n_train", "n_test"]].values.tolist()
        == [[is_train.sum(), (~is_train).sum()]] * 2
    )

    assert (
        run_cli(
            "synthetic-control --zone 7 --control-zones 138 58",
            panel=panel_path,
            output=output_path,
        )
        == 0
    )
    assert set(
        to_pandas(spark.read.parquet(f"{output_path}/weights")).control_zone
    ) == {58, 138}


def test_report_accepts_report_specific_options(spark, tiny_dir, tmp_path):
    assert (
        run_cli(
            "report zone_series",
            data_dir=tiny_dir,
            zone=138,
            save_result=tmp_path / "out",
        )
        == 0
    )
    expected = run_sql(tiny_dir, f"{PANEL_SQL} WHERE pickup_zone = 138")
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(expected)


def test_invalid_input_reports_error_and_writes_no_output(
    spark, tiny_dir, tmp_path, capsys
):
    assert (
        run_cli(
            "prepare-panel",
            trips=f"{tiny_dir}/studies.parquet",
            panel=tmp_path / "panel",
        )
        == 1
    )
    assert "tpep_pickup_datetime" in capsys.readouterr().err
    assert not (tmp_path / "panel").exists()


def test_rejects_identical_input_and_output_paths(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run_cli("audit-trips", trips=tmp_path, quarantine=f"{tmp_path}/")
    assert "no two paths" in capsys.readouterr().err


@pytest.mark.parametrize(
    "spelling",
    ["./{raw}", "file:{folder}/raw", "{folder}/link", "{raw}/inner", "{raw}/inner/.."],
)
def test_rejects_output_overlapping_input_after_path_resolution(
    spark, tiny_dir, tmp_path, capsys, spelling
):
    (tmp_path / "raw").mkdir()
    (tmp_path / "link").symlink_to(tmp_path / "raw")
    shutil.copyfile(f"{tiny_dir}/trips.parquet", tmp_path / "raw/part-0.parquet")
    input_path = os.path.relpath(tmp_path / "raw")
    output_path = spelling.format(raw=input_path, folder=tmp_path)
    for job in (preparation.prepare_panel, preparation.audit_trips):
        with pytest.raises(InputError, match="overlap"):
            job(spark, input_path, output_path)
    assert run_cli("prepare-panel", trips=input_path, panel=output_path) == 1
    assert (
        run_cli(
            "prepare-panel",
            trips=input_path,
            panel=tmp_path / "panel",
            save_result=output_path,
        )
        == 1
    )
    assert capsys.readouterr().err.count("overlap") == 2
    assert os.listdir(input_path) == ["part-0.parquet"]
