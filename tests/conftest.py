"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and ``odd`` comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("stations", "trip_records", "object_arrivals", "bucket_notifications",
          "queue_messages", "kv_puts", "landed_lines", "load_log")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("dockflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Tests run locally; a job's shared folder is a fresh temporary folder here.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dockflow-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    import duckdb

    cons = {}

    def get(folder: str):
        if folder not in cons:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]

    return get
