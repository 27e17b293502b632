import os

import pytest

from topicloom.sources import task_files


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(at):
    uri = "file:" + at("a folder 100%", "file")
    with task_files.create(uri) as file:
        file.write(b"whole")
    with pytest.raises(RuntimeError), task_files.create(uri) as file:
        file.write(b"half")
        raise RuntimeError("stopped by the test")
    assert os.listdir(at("a folder 100%")) == ["file"]
    assert bytes(task_files.read_file_buffer(uri)) == b"whole"
    with task_files.open_file(uri) as file:
        assert file.read_at(2, 1) == b"ho"
