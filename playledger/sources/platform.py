"""Rate-limited HTTP client that calls the platform's endpoints from Spark tasks."""

from __future__ import annotations

import math
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import islice
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# URL templates; `subject` is the vanity name or account id. Owned-games requests include game
# names and played free games. Inventory requests fetch a single page of 50 assets.
ENDPOINT_URLS = {
    "vanity": "https://api.community.example/vanity?key={key}&vanityurl={subject}",
    "player": "https://api.community.example/player?key={key}&accountids={subject}",
    "level": "https://api.community.example/level?key={key}&accountid={subject}",
    "games": (
        "https://api.community.example/games?key={key}&accountid={subject}"
        "&include_appinfo=1&include_played_free_games=1"
    ),
    "inventory": "https://community.example/inventory/{subject}?count=50",
}
# Request timeout per endpoint, in seconds. The games endpoint is the slowest to respond.
TIMEOUTS = {"vanity": 10, "player": 10, "level": 10, "games": 15, "inventory": 10}

_ATTEMPT_SCHEMA = pa.schema(
    {
        "session_id": pa.int64(),
        "subject": pa.string(),
        "endpoint": pa.string(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "fetched_at": pa.timestamp("us", tz="UTC"),
    }
)
# Response bodies can be large, so tasks emit small Arrow batches.
_ATTEMPTS_PER_BATCH = 500

Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body, including for HTTP error statuses."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class Platform:
    """Platform API client with connection, rate limit and retry settings.

    Time is divided into slots of one request each, assigned round-robin to `connections` tasks.
    This enforces the rate limit on a cluster of any size without coordination between tasks. Keep
    speculative execution disabled, as it would exceed the limit.
    """

    api_key: str = field(default="", repr=False)
    urls: Mapping[str, str] = field(default_factory=ENDPOINT_URLS.copy)
    calls_per_second: float = 5.0
    connections: int = 8
    max_attempts: int = 3
    retry_pause: float = 2.0
    transport: Transport = http_get

    def __post_init__(self):
        if min(self.calls_per_second, self.connections, self.max_attempts) <= 0:
            raise ValueError(
                "calls_per_second, connections and max_attempts must be positive"
            )
        if set(self.urls) != set(ENDPOINT_URLS):
            raise ValueError(
                f"urls must name {sorted(ENDPOINT_URLS)}, not {sorted(self.urls)}"
            )
        if not all("{subject}" in template for template in self.urls.values()):
            raise ValueError("every address template needs a {subject}")

    def call(self, requests: DataFrame) -> DataFrame:
        """Return one row per attempt for each (`session_id`, `subject`, `endpoint`) in `requests`.

        Every evaluation of the result resends the requests, so write it to storage before use.
        """
        request_key = ["session_id", "subject", "endpoint"]
        partitioned_df = requests.select(request_key).repartition(
            self.connections, *request_key
        )
        return partitioned_df.mapInArrow(
            self._run_lane, from_arrow_schema(_ATTEMPT_SCHEMA)
        )

    def attempts(self, requests: Iterable[dict], lane: int = 0) -> Iterator[dict]:
        """Send the requests sequentially in the time slots of connection index `lane`.

        Timeouts, rate-limited requests and server errors are retried with exponential backoff.
        Yields one record per attempt, with a null status and body if there was no response.
        """
        backoff, last_timestamp = 0.0, 0
        for request in requests:
            url = self.urls[request["endpoint"]].format(
                key=quote(self.api_key, safe=""),
                subject=quote(request["subject"], safe=""),
            )
            for attempt in range(self.max_attempts):
                self._await_slot(lane, backoff)
                try:
                    status, body = self.transport(url, TIMEOUTS[request["endpoint"]])
                except (OSError, HTTPException):
                    status, body = None, None
                # Keep timestamps strictly increasing: readers use them to distinguish attempts.
                last_timestamp = max(time.time_ns() // 1000, last_timestamp + 1)
                yield {
                    **request,
                    "http_status": status,
                    "body": body,
                    "fetched_at": last_timestamp,
                }
                if status is not None and status != 429 and status < 500:
                    backoff = 0.0
                    break
                backoff = self.retry_pause * 2**attempt

    def _await_slot(self, lane: int, backoff: float) -> None:
        """Sleep for `backoff` seconds, then until the next time slot of connection `lane`."""
        slot_length_ns = math.ceil(1e9 / self.calls_per_second)
        slot = (time.time_ns() + int(backoff * 1e9)) // slot_length_ns + 1
        slot += (lane - slot) % self.connections
        while (wait_ns := slot * slot_length_ns - time.time_ns()) > 0:
            time.sleep(wait_ns / 1e9)

    def _run_lane(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        attempts = self.attempts(requests, lane=TaskContext.get().partitionId())
        while records := list(islice(attempts, _ATTEMPTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, _ATTEMPT_SCHEMA)
