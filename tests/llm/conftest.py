import pytest

from riskloom.llm import execution
from riskloom.session import session_setting


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the shuffle joins used for large corpora."""
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 0)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
