"""Test that multi-step jobs clean up intermediate results in the shared folder."""

import pytest

from tallyhouse.llm.frames import stored_job
from tallyhouse.session import materialize


@stored_job
def doubled(df):
    return materialize(df).selectExpr("id * 2 AS id")


def test_nested_jobs_keep_only_outermost_result(session, tmp_path):
    result_df = stored_job(lambda df: doubled(doubled(df)))(session.range(3))
    assert sorted(row.id for row in result_df.collect()) == [0, 4, 8]
    assert len(list(tmp_path.iterdir())) == 1


def test_failed_job_cleans_up_intermediate_results(session, tmp_path):
    @stored_job
    def failing_job(df):
        doubled(df)
        raise KeyError("stopped")

    with pytest.raises(KeyError):
        failing_job(session.range(3))
    assert list(tmp_path.iterdir()) == []
