"""The daily run as one command: fetch, ingest, geocode, load and transform.

    INCIDENT_API_KEY=... GEOCODER_API_KEY=... spark-submit --py-files roadfeed.zip \\
        roadfeed/daily.py tiles.parquet /lake/incidents --database road_incidents

The tile list is a Parquet table or a JSON file. The snapshot stands for
yesterday unless ``--date`` names another day.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from pyspark.sql import SparkSession

from roadfeed.plans.fetch import http_transport
from roadfeed.plans.workflow import daily_run
from roadfeed.schemas import TILE_LIST
from roadfeed.session import configure
from roadfeed.sources.tile_list import read_tile_file


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadfeed.daily", description="Fetch today's incidents and rebuild all tables.")
    parser.add_argument("tiles", help="tile list, as Parquet or .json")
    parser.add_argument("lake", help="folder of the lake, shared by all executors")
    parser.add_argument("--date", type=dt.date.fromisoformat, default=dt.date.today() - dt.timedelta(days=1), help="snapshot date, yesterday by default")
    parser.add_argument("--database", help="publish the tables under their names in this database")
    args = parser.parse_args(argv)
    missing = [name for name in ("INCIDENT_API_KEY", "GEOCODER_API_KEY") if not os.environ.get(name)]
    if missing:
        parser.error(f"set {' and '.join(missing)}")
    spark = configure(SparkSession.builder.appName("roadfeed-daily").getOrCreate())
    tiles = read_tile_file(spark, args.tiles) if args.tiles.endswith(".json") else spark.read.schema(TILE_LIST).parquet(args.tiles)
    incidents, geocoder = (http_transport(os.environ[name]) for name in ("INCIDENT_API_KEY", "GEOCODER_API_KEY"))
    tables = daily_run(spark, tiles, incidents, geocoder, args.lake, args.date, database=args.database)
    print(f"{args.date}: {', '.join(tables)}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
