"""Run a copy job from a settings file: ``python -m lakeveil job.properties``."""

import argparse
import json
import sys
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakeveil.errors import SettingsError
from lakeveil.plans.properties import read_job, read_properties
from lakeveil.plans.settings import run_job, undo_job
from lakeveil.service.standin import digest_service


def _create_spark_session(properties: Mapping[str, str]) -> SparkSession:
    builder = SparkSession.builder.appName("lakeveil")
    if metastore_uris := properties.get("hive.metastore.uris", "").strip():
        builder = builder.config(
            "spark.hadoop.hive.metastore.uris", metastore_uris
        ).enableHiveSupport()
    return builder.getOrCreate()


def main(argv: Sequence[str] | None = None) -> int:
    """Preview the protected rows, run the copy and print the result as JSON; return 2 if refused."""
    parser = argparse.ArgumentParser(
        prog="lakeveil", description="Copy a table with columns protected."
    )
    parser.add_argument("settings", type=Path, help="a properties file")
    parser.add_argument(
        "--run-id", help="names the run, so that its retry stores no row twice"
    )
    parser.add_argument(
        "--preview", action="store_true", help="show rows, but write nothing"
    )
    parser.add_argument(
        "--stand-in",
        action="store_true",
        help="preview without the service; writes nothing",
    )
    parser.add_argument(
        "--undo", action="store_true", help="take back the run that --run-id names"
    )
    args = parser.parse_args(argv)
    should_write = not (args.preview or args.stand_in)
    if args.undo and not (args.run_id and should_write):
        parser.error("--undo needs a --run-id, and can't be previewed.")
    try:
        properties = read_properties(args.settings.read_bytes())
        settings, site = read_job(properties, digest_service if args.stand_in else None)
    except SettingsError as exc:
        parser.error(str(exc))

    def show_preview(df: DataFrame) -> None:
        df.show()

    if args.undo:
        result = undo_job(
            _create_spark_session(properties), settings, site, args.run_id
        )
    else:
        result = run_job(
            _create_spark_session(properties),
            settings,
            site,
            show_preview,
            should_write,
            args.run_id,
        )
    print(json.dumps(result._asdict()))
    return 2 if result.status == "refused" else 0


if __name__ == "__main__":
    sys.exit(main())
