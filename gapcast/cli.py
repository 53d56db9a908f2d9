"""Command-line interface for running a job from a settings file: ``python -m gapcast <job> <settings>``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gapcast import __version__
from gapcast.errors import DataError, SettingsError
from gapcast.plans import (
    assemble,
    degrade,
    features,
    ingest,
    nowcast,
    packaging,
    scoring,
    training,
)
from gapcast.session import build_session
from gapcast.settings import from_mapping
from gapcast.sources.files import Location

JOBS: dict[str, tuple[type, Callable]] = {
    "ingest-stations": (ingest.StationSettings, ingest.ingest_stations),
    "ingest-pixels": (ingest.PixelSettings, ingest.ingest_pixels),
    "ingest-areas": (ingest.AreaSettings, ingest.ingest_areas),
    "harmonise": (ingest.HarmoniseSettings, ingest.harmonise),
    "assemble": (assemble.AssembleSettings, assemble.assemble_panel),
    "degrade": (degrade.DegradeSettings, degrade.publish_degraded),
    "features": (features.FeatureSettings, features.publish_features),
    "train": (training.TrainingSettings, training.train),
    "package": (packaging.PackagingSettings, packaging.package_run_folders),
    "score": (scoring.ScoringSettings, scoring.score_panel),
    "nowcast": (nowcast.NowcastSettings, nowcast.nowcast_from_raw),
}


def run_job(spark: SparkSession, name: str, settings_path: str) -> object:
    settings_cls, job = JOBS[name]
    return job(
        spark, from_mapping(settings_cls, Location(spark, settings_path).read_record())
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="gapcast", description="Run a job from a settings file."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (_, job) in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument(
            "settings", help="a JSON or YAML file, on any file system that Spark reads"
        )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gapcast").setLevel(logging.INFO)
    try:
        run_job(build_session(f"gapcast {args.job}"), args.job, args.settings)
    except (SettingsError, DataError, FileNotFoundError, FileExistsError) as error:
        print(f"gapcast {args.job}: {error}", file=sys.stderr)
        return 1
    return 0
