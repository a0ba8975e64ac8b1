"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``, and ``odd``: a small copy of the tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("cinemetric-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cinemetric-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="cinemetric-case-")


def _by_partition(data_dir: str, out: str) -> list[str]:
    """The MOVIE records, one file for each broker partition."""
    os.makedirs(out)
    rows = pq.read_table(os.path.join(data_dir, "movie_messages.parquet"))
    files = []
    for p in sorted(set(rows["kafka_partition"].to_pylist())):
        files.append(os.path.join(out, f"part-{p}.parquet"))
        pq.write_table(rows.filter(pa.compute.equal(rows["kafka_partition"], p)), files[-1])
    return files


@pytest.fixture()
def arrivals(data_root, tmp_dir):
    """A landing folder, and a function that lands half of the files, then the rest."""
    data_dir, landing = os.path.join(data_root, "sf0.01"), os.path.join(tmp_dir, "landing")
    files = _by_partition(data_dir, os.path.join(tmp_dir, "staged"))
    os.makedirs(landing)

    def halves():
        for some in (files[:4], files[4:]):
            for f in some:
                os.link(f, os.path.join(landing, os.path.basename(f)))
            yield landing
    return data_dir, halves


def _forget_last_commit(ckpt: str) -> None:
    """Leave what a crash after writing a batch leaves: the table has it, the checkpoint doesn't."""
    commits = os.path.join(ckpt, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for f in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, f)):
            os.remove(os.path.join(commits, f))


@pytest.fixture()
def forget_last_commit():
    return _forget_last_commit
