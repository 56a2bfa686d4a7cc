"""The incident API as a table that Spark reads, without landing files first.

    register_incident_api(spark, tiles, http_transport(key))
    spark.read.format("incident_api").option("tiles", "tl-00001,tl-00002").load()

Requests are sent only for the tiles that the ``tiles`` option names, or for the
whole list without it. The number of partitions caps how many run at once.

Conditions on the loaded rows don't limit the requests. If the source took such
conditions, a query that reads one loaded table twice under different ones would
get the rows of the last one only.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from roadfeed.plans.fetch import INCIDENT_POLICY, RequestPolicy, Transport, incident_request, request_with_policy, ship_by_value
from roadfeed.sources.responses import with_body_parts

FORMAT = "incident_api"
SCHEMA = "tile_id string, requests bigint, status bigint, body string, waited_seconds double"


def api_source(tiles: list[dict], send: Transport, policy: RequestPolicy, sleep: Callable[[float], None]) -> type[DataSource]:
    """A data source with one row per tile: the final status and body, the requests sent, and the time waited between them."""

    class Tiles(InputPartition):
        def __init__(self, rows: list[dict]):
            self.rows = rows

    class Reader(DataSourceReader):
        def __init__(self, asked: str | None):
            self.asked = asked

        def partitions(self) -> list[InputPartition]:
            names = None if self.asked is None else {name.strip() for name in self.asked.split(",")}
            rows = [row for row in tiles if names is None or row["tile_id"] in names]
            return [Tiles(rows[k :: policy.concurrency]) for k in range(policy.concurrency)]

        def read(self, partition: Tiles) -> Iterator[tuple]:
            for row in partition.rows:
                waits: list[float] = []

                def wait(seconds: float) -> None:
                    waits.append(seconds)
                    sleep(seconds)

                status, made, body = request_with_policy(send, incident_request(row), policy, wait)
                yield row["tile_id"], made, status, body, float(sum(waits))

    class IncidentApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema: object) -> DataSourceReader:
            return Reader(self.options.get("tiles"))

    return IncidentApi


def register_incident_api(
    spark: SparkSession, tiles: DataFrame, send: Transport, policy: RequestPolicy = INCIDENT_POLICY, sleep: Callable[[float], None] = time.sleep
) -> None:
    """Let this session read the API by the format name ``incident_api``, one row per tile.

    ``tiles`` needs tile_id and request_bbox. The list is hand-pruned to a few
    thousand tiles and held by the source; other columns go to the transport with
    the request. Every read of the rows sends the requests anew.
    """
    ship_by_value(send)
    spark.dataSource.register(api_source([row.asDict(recursive=True) for row in tiles.collect()], send, policy, sleep))


def active_incident_counts(answers: DataFrame) -> DataFrame:
    """Per tile, how many incidents are active now; null where the API gave no list of them."""
    count = F.when(F.col("status") == 200, F.col("incident_count"))
    return with_body_parts(answers).select("tile_id", "requests", "status", count.alias("incidents"), F.col("waited_seconds").cast("bigint").alias("waited_seconds"))
