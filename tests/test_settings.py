from pathlib import Path
from types import SimpleNamespace

import pytest

from gapcast.cli import JOBS
from gapcast.errors import SettingsError
from gapcast.session import new_work_folder
from gapcast.settings import from_mapping
from gapcast.sources.files import Location

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"
MINIMAL_CONFIG = {
    "input": {"path": "raw.csv"},
    "output": {"base_path": "out", "registry_path": "registry"},
}


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_valid_example_config(spark, job):
    pytest.importorskip("yaml")
    settings_cls, _ = JOBS[job]
    assert isinstance(
        from_mapping(
            settings_cls, Location(spark, EXAMPLES_DIR / f"{job}.yml").read_record()
        ),
        settings_cls,
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(sparkContext=context, conf={}), "a")


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_folder(spark, "a")
    second = new_work_folder(spark, "a")
    assert first.path != second.path
    assert first.path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
