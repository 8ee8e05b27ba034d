import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from reviewyard.session import configure_session
from reviewyard.sources.landing import FEEDS, LANDING_COLUMNS, LINE_COLUMNS, Landing


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("reviewyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure_session(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


_FEED_BASE = {"business": 1, "users": 2, "reviews": 3}


def make_landing(spark, landings):
    """Build a landing area from ``[(feed, path, content_key, minute, [lines...]), ...]``.

    Landings arrive one minute apart in the given order unless ``minute`` is set.
    """
    files, lines = [], {feed: [] for feed in FEEDS}
    start = dt.datetime(2024, 5, 1, 12, 0)
    for n, (feed, path, key, minute, raw_lines) in enumerate(landings, start=1):
        file_id = _FEED_BASE[feed] * 1000 + n
        when = start + dt.timedelta(minutes=n if minute is None else minute)
        files.append((file_id, path, feed, 100, when, key))
        for no, raw in enumerate(raw_lines, start=1):
            lines[feed].append((file_id * 1000 + no, file_id, no, raw))
    files_df = spark.createDataFrame(
        files, "file_id bigint, path string, feed string, size_bytes bigint, "
               "last_modified timestamp, content_key string").select(*LANDING_COLUMNS)
    lines_df = {
        feed: spark.createDataFrame(rows, "line_id bigint, file_id bigint, line_no int, raw string")
        .select(*LINE_COLUMNS)
        for feed, rows in lines.items()
    }
    return Landing(files_df, lines_df)
