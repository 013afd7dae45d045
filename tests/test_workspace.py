"""Test the shared checkpoint folder, driver collect limits and file operations."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from dropmill import storage, workspace
from dropmill.errors import DropmillError, TooLarge
from dropmill.sinks.files import get_file_location
from tests.helpers import read_tree, write_tree


def test_checkpoint_writes_to_configured_folder(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    existing_files = set(read_tree(checkpoint_dir))
    assert workspace.checkpoint(spark.range(3)).count() == 3
    assert any(
        "/rdd-" in name for name in set(read_tree(checkpoint_dir)) - existing_files
    )


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(DropmillError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(workspace.collect_bounded(spark.range(5), "things", limit=5)) == 5
    with pytest.raises(TooLarge, match="more than 5 things"):
        workspace.collect_bounded(spark.range(6), "things", limit=5)


def test_failed_write_preserves_original_and_removes_temp_files(tmp_path):
    write_tree(tmp_path, {"file": "old"})
    with pytest.raises(RuntimeError), storage.scratch_folder(str(tmp_path)) as staging:
        with storage.replacing(f"{tmp_path}/file", staging) as out:
            out.write(b"half")
            raise RuntimeError
    assert read_tree(tmp_path) == {"file": b"old"} and os.listdir(tmp_path) == ["file"]


def test_file_location_prevents_path_traversal():
    assert get_file_location("/zone", "..", "../a/b") == "/zone/%2E./%2E.%2Fa%2Fb.csv"


@pytest.mark.parametrize(
    "location", ["/a/b c%20", "file:/a/b c%20", "file:///a/b c%20/"]
)
def test_local_paths_are_not_url_decoded(location):
    assert storage.absolute(location) == "/a/b c%20"
