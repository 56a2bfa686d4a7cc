"""Requests to the incident API and the reverse geocoder, as Spark stages.

Requests run inside ``mapInPandas`` tasks; the number of partitions caps
how many run at once, which is what keeps within the APIs' rate limits.
The transport is a caller-supplied function, so tests and replays run with
no network; ``http_transport`` is the real one.

Each request follows the retry policy of the daily fetcher: up to five
attempts; on 200 keep the answer (the geocoder then pauses 0.7 s); on 429
wait and retry; on a connection error wait and retry; on any other status
give up at once. Every request leaves one result row, failed ones included,
so lost data can be counted.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.sources.responses import server_used

# Incident request: fields asked for, causes asked for (codes 0-11 and 14)
# and only incidents valid now.
INCIDENT_URL = "https://api.tomtom.com/traffic/services/5/incidentDetails"
INCIDENT_FIELDS = (
    "{incidents{type,geometry{type,coordinates},properties{id,iconCategory,magnitudeOfDelay,"
    "events{description,code,iconCategory},startTime,endTime,from,to,length,delay,roadNumbers,"
    "timeValidity,probabilityOfOccurrence,numberOfReports,lastReportTime,"
    "tmc{countryCode,tableNumber,tableVersion,direction}}}}"
)
INCIDENT_CATEGORIES = "0,1,2,3,4,5,6,7,8,9,10,11,14"

# Reverse geocoder endpoints by server, and the zoom level asked for.
GEOCODER_URLS = {
    "US": "https://us1.locationiq.com/v1/reverse",
    "EU": "https://eu1.locationiq.com/v1/reverse",
}
GEOCODER_ZOOM = 10


@dataclass(frozen=True)
class RequestPolicy:
    attempts: int
    timeout_s: float
    wait_rate_limited_s: float
    wait_connection_error_s: float
    wait_after_success_s: float
    concurrency: int


INCIDENT_POLICY = RequestPolicy(5, 15.0, 5.0, 5.0, 0.0, 5)
GEOCODER_POLICY = RequestPolicy(5, 15.0, 2.0, 4.0, 0.7, 2)

LANDING_SCHEMA = (
    "response_id bigint, tile_id string, server string, snapshot_date date, "
    "fetched_at timestamp, landed_at timestamp, status bigint, attempts bigint, body string"
)
REPLY_SCHEMA = (
    "lon double, lat double, server string, status bigint, attempts bigint, body string, "
    "replied_at timestamp"
)

Transport = Callable[[dict], tuple[int, str | None]]


def request_with_policy(
    send: Transport, request: dict, policy: RequestPolicy, sleep: Callable[[float], None] = time.sleep
) -> tuple[int | None, int, str | None]:
    """(final status, attempts made, body). A connection error is the
    transport raising ``ConnectionError``; its status is null."""
    status: int | None = None
    body: str | None = None
    made = 0
    while made < policy.attempts:
        made += 1
        try:
            status, body = send(request)
        except ConnectionError:
            status, body = None, None
            sleep(policy.wait_connection_error_s)
            continue
        if status == 200:
            if policy.wait_after_success_s:
                sleep(policy.wait_after_success_s)
            return status, made, body
        if status == 429:
            sleep(policy.wait_rate_limited_s)
            continue
        return status, made, None
    return status, made, body


def http_transport(key: str) -> Transport:
    """A transport that sends the request over HTTPS with the API key."""

    def send(request: dict) -> tuple[int, str | None]:
        params = dict(request["params"], key=key)
        url = f"{request['url']}?{urllib.parse.urlencode(params)}"
        req = urllib.request.Request(url, headers={"accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=request.get("timeout", 15)) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError) as err:
            raise ConnectionError(str(err)) from err

    return send


def incident_request(row: dict) -> dict:
    return {
        "url": INCIDENT_URL,
        "params": {
            "bbox": row["request_bbox"], "fields": INCIDENT_FIELDS, "language": "en-GB",
            "categoryFilter": INCIDENT_CATEGORIES, "timeValidityFilter": "present",
        },
        "timeout": INCIDENT_POLICY.timeout_s,
        "row": row,
    }


def geocoder_request(row: dict) -> dict:
    return {
        "url": GEOCODER_URLS[row["endpoint"]],
        "params": {"lon": row["lon"], "lat": row["lat"], "format": "json", "zoom": GEOCODER_ZOOM},
        "timeout": GEOCODER_POLICY.timeout_s,
        "row": row,
    }


def ship_by_value(*functions: Callable) -> None:
    """Send the request code and the transport with each task, so executors
    need not have this package installed."""
    for f in (request_with_policy, *functions):
        module = sys.modules.get(getattr(f, "__module__", ""), None)
        if module is not None and module.__name__ not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(module)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def fetch_tiles(
    tiles: DataFrame,
    send: Transport,
    snapshot_date: dt.date,
    policy: RequestPolicy = INCIDENT_POLICY,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """One landing row per tile: the result of its incident request.

    ``tiles`` needs tile_id, server and request_bbox (as the tile list scan
    gives them); other columns are handed to the transport with the request.
    A tile without request_bbox is not asked for and lands as failed, with no attempts.
    Every call numbers its responses anew.
    """
    ship_by_value(send)
    keyed = tiles.withColumn("snapshot_date", F.lit(snapshot_date)).withColumn(
        "response_id", F.abs(F.xxhash64("tile_id", "snapshot_date", F.lit(_now())))
    ).withColumn("server_used", server_used(F.col("server")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                fetched_at = _now()
                status, made, body = None, 0, None
                if row["request_bbox"] is not None:
                    status, made, body = request_with_policy(send, incident_request(row), policy, sleep)
                out.append({
                    "response_id": row["response_id"], "tile_id": row["tile_id"],
                    "server": row["server"], "snapshot_date": row["snapshot_date"],
                    "fetched_at": fetched_at, "landed_at": _now(), "status": status,
                    "attempts": made, "body": body,
                })
            yield pd.DataFrame(out, columns=[f.split()[0] for f in LANDING_SCHEMA.split(", ")])

    return keyed.repartition(policy.concurrency).mapInPandas(run, LANDING_SCHEMA)


def geocode_cells(
    cells: DataFrame,
    send: Transport,
    policy: RequestPolicy = GEOCODER_POLICY,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """One reply row per requested cell, shaped like recorded geocoder
    replies. ``cells`` needs lon, lat, server and endpoint."""

    ship_by_value(send)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                status, made, body = request_with_policy(send, geocoder_request(row), policy, sleep)
                out.append({
                    "lon": row["lon"], "lat": row["lat"], "server": row["endpoint"],
                    "status": status, "attempts": made, "body": body, "replied_at": _now(),
                })
            yield pd.DataFrame(out, columns=[f.split()[0] for f in REPLY_SCHEMA.split(", ")])

    return cells.repartition(policy.concurrency).mapInPandas(run, REPLY_SCHEMA)
