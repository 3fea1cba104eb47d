from pathlib import Path

import pytest

from roadpulse.plans.serving.insights import run_history
from roadpulse.scratch import checkpoint, materialize
from roadpulse.sources import layouts
from roadpulse.sources.run_log import get_current_model_path, logged_run, register_model
from roadpulse.sources.warehouse import Warehouse
from tests.compare import collect_sorted_rows


def test_runs_are_logged_with_status_and_metadata(warehouse):
    with logged_run(warehouse, "good") as run:
        run.params(depth=3)
        run.metrics(score=0.5)
        run.metrics(step=7, score=0.1)
        run.artifact("detail", {"a": [1]})
    with pytest.raises(KeyError), logged_run(warehouse, "bad"):
        raise KeyError

    assert collect_sorted_rows(
        run_history(warehouse), "job", "status", "params", "metrics"
    ) == [
        ("bad", "failed", {}, {}),
        ("good", "finished", {"depth": "3"}, {"score": 0.5}),
    ]
    artifacts = warehouse[layouts.RUN_LOG].read().filter("kind = 'artifact'")
    assert collect_sorted_rows(artifacts, "key", "text") == [("detail", '{"a": [1]}')]


def test_unreachable_run_log_does_not_fail_job(spark, caplog):
    with logged_run(Warehouse(spark, "nosuchscheme://host/warehouse"), "job") as run:
        run.metrics(rows=3)
    assert "run log not written" in caplog.text


def test_current_model_is_latest_registered_per_name(warehouse):
    with logged_run(warehouse, "job") as run:
        for name, path in [("tree", "first"), ("line", "other"), ("tree", "second")]:
            register_model(warehouse, run, name, path, {}, {})
    assert [get_current_model_path(warehouse, name) for name in ("tree", "line")] == [
        "second",
        "other",
    ]
    with pytest.raises(LookupError):
        get_current_model_path(warehouse, "forest")


@pytest.mark.parametrize("cut", [checkpoint, materialize])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, cut):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    assert cut(spark.range(5)).count() == 5
    assert set(checkpoint_dir.glob("*/*")) - paths_before
