"""Tests for the shared directory and the work directories created under it."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from offblock.sources.folders import shared_folder, new_work_dir_path
from offblock.sources.tables import scratch_tables

# Run in a subprocess because a session's shared directory cannot be unset.
UNCONFIGURED_JOB = """
from offblock.session import build_session
from offblock.sources.folders import exists, shared_folder

spark = build_session("local[1]")
folder = shared_folder(spark)
assert exists(spark, folder) and shared_folder(spark.newSession()) == folder
print(folder)
"""


def test_work_dir_paths_are_unique_and_under_shared_dir(spark):
    first = new_work_dir_path(spark, "job")
    second = new_work_dir_path(spark, "job")
    assert first != second
    assert str(Path(first).parent) == spark.conf.get("spark.checkpoint.dir")


def test_local_mode_creates_shared_dir_and_removes_it_on_exit(tmp_path, pytestconfig):
    stdout = subprocess.check_output(
        [sys.executable, "-c", UNCONFIGURED_JOB],
        cwd=pytestconfig.rootpath,
        env=os.environ | {"SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path)},
        text=True,
        timeout=300,
    )
    shared_dir = Path(urlparse(stdout.splitlines()[-1]).path)
    if not shared_dir.is_relative_to(tmp_path):
        pytest.skip("this environment names a shared folder for every session")
    assert not shared_dir.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_tables_are_removed_on_context_exit(spark):
    shared_dir = Path(shared_folder(spark))
    entries_before = set(shared_dir.iterdir())
    with scratch_tables(spark.range(3)) as (scratch_df,):
        assert scratch_df.count() == 3
    assert set(shared_dir.iterdir()) == entries_before
