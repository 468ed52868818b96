import pytest

from tallyrisk.operators import joins, ranks
from tallyrisk.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark, monkeypatch):
    """Run a test with broadcast joins, then with broadcasting disabled to force salted joins."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["whole", "sliced"])
def either_ranking(request, monkeypatch):
    """Run a test with each group ranked in one window, then with groups split into tiny slices."""
    if request.param == "sliced":
        monkeypatch.setattr(ranks, "MAX_WINDOW_ROWS", 2)
    return request.param
