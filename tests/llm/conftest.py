"""Fixtures for the training-data tests."""

import pytest

from tallyhouse.session import SHARED_FOLDER_SETTING


@pytest.fixture
def session(spark, tmp_path):
    """Create an isolated session that uses `tmp_path` as its shared folder."""
    isolated_session = spark.newSession()
    isolated_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    isolated_session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    return isolated_session
