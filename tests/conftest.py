import os
from pathlib import Path

import pytest

from tests import datasets
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a function that resolves a ``datasets`` builder name or a supplied scale factor to its data directory."""
    cached_dirs: dict[str, str] = {}

    def get_dataset_dir(name: str) -> str:
        if name not in datasets.DATASET_BUILDERS:
            if "TEST_DATA_DIR" not in os.environ:
                pytest.fail(
                    "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                    pytrace=False,
                )
            return str(Path(os.environ["TEST_DATA_DIR"], name))
        if name not in cached_dirs:
            cached_dirs[name] = datasets.write_tables(
                tmp_path_factory.mktemp(name), **datasets.DATASET_BUILDERS[name]()
            )
        return cached_dirs[name]

    return get_dataset_dir
