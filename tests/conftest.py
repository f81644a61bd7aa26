import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_shop
from tests.compare import PLANS, assert_matches_sql, get_reference_sql
from tillstream.session import create_local_session

SPARK_CONF = {
    # The test data spans a DST transition in this time zone, which must not affect any result.
    "spark.sql.session.timeZone": "America/New_York",
    # The suite runs thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 "
    "-XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(settings=SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor, such as 'sf0.01', to its sample data directory."""
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd-shop"))
    odd_shop.write_tables(data_dir, odd_shop.tables(seed=7))
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty-shop"))
    odd_shop.write_tables(data_dir, {})
    return data_dir


@pytest.fixture(scope="session", autouse=True)
def plan_comparisons(request, spark, odd_dir, sample_dir, empty_dir):
    """Yield futures for the selected plan-versus-SQL comparisons, keyed by (plan name, shop).

    Small Spark jobs leave most cores idle, so these run concurrently with the other tests in separate sessions.
    """

    def compare_plan(plan_name: str, shop: str) -> None:
        data_dir = (
            sample_dir("sf0.001")
            if shop == "sample"
            else {"odd": odd_dir, "empty": empty_dir}[shop]
        )
        assert_matches_sql(
            PLANS[plan_name](spark.newSession(), data_dir),
            data_dir,
            get_reference_sql(plan_name),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path.name == "test_plans_match_sql.py"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["plan_name"], case["shop"]): pool.submit(compare_plan, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
