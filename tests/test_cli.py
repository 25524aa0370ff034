from datetime import date
from types import SimpleNamespace

import pytest

from dialtide import cli
from dialtide.plans.orders.volumes import orders_by_day
from dialtide.session import CHECKPOINT_DIR_KEY, make_unique_path, get_checkpoint_dir
from dialtide.sources.tables import read_table


def run(spark, *argv):
    cli.run(spark, cli.parse_arguments(argv))


def test_prints_report(spark, tiny, capsys):
    run(spark, "order_preview", tiny, "--count", "2")
    assert capsys.readouterr().out.count("\n|") == 3


def test_unique_paths_are_under_configured_checkpoint_dir(spark):
    assert make_unique_path(spark, "job").startswith(
        f"{spark.conf.get(CHECKPOINT_DIR_KEY)}/job-"
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
