"""Shared fixtures: one local session for the whole run, and the folder of
test tables taken from TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from fxlake.session import get_session
    scratch = str(tmp_path_factory.mktemp("spark"))
    s = get_session("local[4]", app_name="fxlake-tests", shuffle_partitions=8,
                    extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                           "spark.sql.adaptive.enabled": "true",
                           "spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
