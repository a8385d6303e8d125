"""Test the CLI and the location of intermediate job files."""

import datetime
from types import SimpleNamespace

import pytest

from barwright.cli import main
from barwright.sources.scratch import get_shared_folder, materialize


def test_query_prints_and_saves_result(spark, sample_dir, output, capsys):
    main(["query", "feature_preview", sample_dir, "--rows", "3", "--save-to", output])
    assert "sma_20" in capsys.readouterr().out
    assert spark.read.parquet(output).count() == 3
    with pytest.raises(SystemExit, match="already exists"):
        main(["query", "feature_preview", sample_dir, "--save-to", output])


def test_missing_input_exits_with_error_message(spark, output):
    with pytest.raises(SystemExit, match="barwright: Cannot find the price bars"):
        main(["job", "build_features", f"{output}/absent.csv", output])


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in materialize(spark.range(3)).inputFiles()[0]
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
