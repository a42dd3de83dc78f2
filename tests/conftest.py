import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from jobspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "jobspark-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="jobspark-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


RESPONSE_SCHEMA = (
    "response_id bigint, run_id bigint, source_type string, company_slug string, kind string, url string, "
    "page_offset int, status int, error string, body string, fetched_at timestamp"
)


@pytest.fixture
def responses(spark):
    import datetime as dt

    def make(rows):
        full = []
        for i, r in enumerate(rows):
            full.append((
                r.get("response_id", i + 1), r.get("run_id", 2026050110), r.get("source_type", "greenhouse"),
                r.get("company_slug", "acme-robotics"), r.get("kind", "listing"), r.get("url", f"https://x/{i}"),
                r.get("page_offset"), r.get("status", 200), r.get("error"), r.get("body"),
                r.get("fetched_at", dt.datetime(2026, 5, 1, 10, 0)),
            ))
        return spark.createDataFrame(full, RESPONSE_SCHEMA)

    return make
