import pytest

from isoclime.llm.tables import tokenizer_path
from isoclime.operators import grouping
from tests.support import spark_setting


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Lower the thresholds so that small tables take the large-table path: shuffle joins with salted hot keys."""
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(grouping, "ROWS_PER_SALT", 10)
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path().removeprefix("file://")
