"""Tests for the CLI and default output folder resolution."""

import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.cli import main
from riskloom.storage import resolve_output_folder, get_shared_folder
from riskloom.versions import require_latest_version
from tests.helpers import read_csv_parts


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert "roc_curve: The full ROC curve" in capsys.readouterr().out


def test_run_applies_options_and_does_not_require_drop_list(spark, odd, tmp_path):
    shutil.copytree(
        odd, tmp_path / "data", ignore=shutil.ignore_patterns("feature_drop*")
    )
    path_args = ["--input", str(tmp_path / "data"), "--output", str(tmp_path)]
    options = "--folds 2 --max-trees 1 --min-leaf-rows 2 --min-split-gain 1e9 --source-rows 30"
    main(["run", *path_args, *options.split(), "--encoding", "bureau=drop_first"])
    run_dir = Path(require_latest_version(spark, str(tmp_path)))
    report = json.loads((run_dir / "report.json").read_text())
    assert [entry["fold"] for entry in report["auc"]] == [0, 1, 2]
    assert [fold["smallest_gain"] for fold in report["folds"]] == [None, None]
    assert 0 < report["folds"][0]["train_rows"] + report["folds"][0]["valid_rows"] <= 30
    assert read_csv_parts(run_dir / "submission")[0] == ["SK_ID_CURR", "TARGET"]
    vocabularies = json.loads((run_dir / "recipe.json").read_text())["vocabularies"]
    assert "nan" in vocabularies["bureau_balance"]["status"]
    assert "nan" not in vocabularies["bureau"]["credit_active"]


def test_job_command_saves_result_alongside_job_outputs(spark, odd, tmp_path):
    main(["job", "pos_cash_features", "--input", odd, "--output", str(tmp_path)])
    result_df = spark.read.parquet(str(tmp_path / "results" / "pos_cash_features"))
    assert (
        result_df.count()
        == spark.read.parquet(str(tmp_path / "pos_cash_balance_features")).count()
    )


@pytest.mark.parametrize(("flags", "target"), [([], 2.0), (["--normalize"], 0.5)])
def test_blend_combines_files_with_the_given_weights(spark, tmp_path, flags, target):
    (tmp_path / "a.csv").write_text("SK_ID_CURR,TARGET\n1,0.5\n2,0.5\n")
    (tmp_path / "b.csv").write_text("SK_ID_CURR,risk\n1,0.5\n")
    files = [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    main(["blend", *files, "--weights", "1", "3", "--output", str(tmp_path), *flags])
    assert read_csv_parts(tmp_path / "blend") == (
        ["SK_ID_CURR", "target"],
        [["1", str(target)]],
    )


def test_blend_requires_one_weight_per_file(spark, tmp_path):
    with pytest.raises(SystemExit, match="as many --weights"):
        main(["blend", "a.csv", "b.csv", "--output", str(tmp_path)])


def test_default_output_is_a_unique_folder_on_shared_storage(spark):
    assert resolve_output_folder(spark).startswith(get_shared_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_folder(spark)
    assert resolve_output_folder(spark) != resolve_output_folder(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
