import os
from pathlib import Path
from unittest.mock import Mock

import pytest

from topicloom.sources.storage import Storage


@pytest.fixture
def storage(spark, at):
    Path(at("old")).write_text("old")
    Path(at("new")).write_text("new")
    return Storage(spark, at())


def test_write_text_overwrites_without_leaving_temp_files(storage, at):
    storage.write_text(at("old"), "naïve")
    assert storage.read_text(at("old")) == "naïve"
    assert sorted(os.listdir(at())) == ["new", "old"]


def test_replace_file_succeeds_when_filesystem_rename_fails(storage, monkeypatch, at):
    mock_fs = Mock(wraps=storage._fs, rename=Mock(return_value=False))
    monkeypatch.setattr(storage, "_fs", mock_fs)
    storage.replace_file(at("new"), at("old"))
    assert os.listdir(at()) == ["old"]
    assert storage.read_text(at("old")) == "new"


def test_replace_file_raises_when_target_is_directory(storage, at):
    storage.make_folder(at("folder"))
    with pytest.raises(IsADirectoryError):
        storage.replace_file(at("new"), at("folder"))
    assert storage.names(at()) == ["folder", "new", "old"]
