"""Tests for session defaults, the shared directory and concurrent actions."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from panelsmith.plans.samples import class_counts
from panelsmith.runtime import run_concurrently, batch_by_size, get_shared_dir
from panelsmith.session import apply_job_defaults


def make_stub_session(master, conf):
    """Return a stub SparkSession with no checkpoint directory set yet."""
    context = Mock(master=master)
    context.getCheckpointDir.side_effect = lambda: next(
        (call.args[0] for call in context.setCheckpointDir.mock_calls), None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_shared_dir_falls_back_to_temp_dir_in_local_mode():
    assert "panelsmith-" in get_shared_dir(make_stub_session("local[2]", {}))


def test_session_config_overrides_job_defaults(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    apply_job_defaults(session)
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_jobs_do_not_modify_session_config(spark, awkward_study):
    session = spark.newSession()
    original_conf = session.conf.getAll
    class_counts(session, awkward_study).collect()
    assert session.conf.getAll == original_conf


def test_batch_by_size_respects_limit_and_keeps_oversized_items():
    assert list(batch_by_size([2, 3, 9, 1, 4, 1], int, 5)) == [[2, 3], [9], [1, 4], [1]]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
