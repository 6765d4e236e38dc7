from pathlib import Path
from unittest.mock import Mock

import pytest

from tillscope import workspace
from tillscope.parallel import run_concurrently


def make_session_without_workspace(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_session_without_workspace(master))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert workspace.materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert Path(workspace.new_run_folder(spark)).parent == checkpoint_dir


def test_lookup_over_broadcast_limit_uses_sort_merge_join_and_keeps_all_rows(
    spark, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    for extra_rows, join_strategy in [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]:
        num_rows = workspace.MAX_BROADCAST_ROWS + extra_rows
        joined_df = spark.range(20_000).join(
            workspace.build_lookup_table(spark.range(num_rows)), "id"
        )
        joined_df.explain()
        assert join_strategy in capsys.readouterr().out
        assert joined_df.count() == num_rows


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1 / 0, lambda: results.append(spark.range(2).count()))
    assert results == [2]
