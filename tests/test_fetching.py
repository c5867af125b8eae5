"""Test platform API calls using stubbed responses and a dummy API key, without network access."""

import gzip
import io
import json
import math
from collections import Counter
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from playledger.operators.decoding import build_observations
from playledger.schemas import ENDPOINTS, INPUTS, RECORDINGS, RESPONSES
from playledger.scratch import materialize
from playledger.sources import platform
from playledger.sources.fetching import ACCOUNT_ENDPOINTS, fetch_and_land
from playledger.sources.json_lines import LandingZone
from playledger.sources.platform import Platform
from playledger.sources.recordings import RecordedPlatform
from tests.builders import day, make_df
from tests.comparison import collect_sorted_rows


class FakeClock:
    """Fake `time` module whose clock advances only when `sleep` is called."""

    nanoseconds = 0

    def time_ns(self):
        return self.nanoseconds

    def sleep(self, seconds):
        self.nanoseconds += math.ceil(seconds * 1e9)


@pytest.fixture
def clock(monkeypatch):
    monkeypatch.setattr(platform, "time", FakeClock())


def calls(*endpoints, subject="7"):
    return [
        {"session_id": 1, "subject": subject, "endpoint": endpoint}
        for endpoint in endpoints
    ]


@pytest.mark.parametrize(
    "lane, seconds", [(0, [2, 4, 6]), (1, [0.5, 2.5, 4.5]), (2, [1, 3, 5])]
)
def test_connections_are_staggered_within_rate_limit(clock, lane, seconds):
    client = Platform(
        calls_per_second=2, connections=4, transport=lambda url, timeout: (200, "{}")
    )
    attempts = client.attempts(calls(*["level"] * 3), lane)
    assert [attempt["fetched_at"] / 1e6 for attempt in attempts] == seconds


def test_retries_only_transient_failures_with_exponential_backoff(clock):
    statuses = iter([None, 429, 200, 403, 503, 503, 503])

    def transport(url, timeout):
        status = next(statuses)
        if status is None:
            raise TimeoutError
        return status, "body"

    client = Platform(
        calls_per_second=1, connections=1, retry_pause=10, transport=transport
    )
    attempts = list(client.attempts(calls("player", "inventory", "games")))
    assert Counter(a["endpoint"] for a in attempts) == {
        "player": 3,
        "inventory": 1,
        "games": 3,
    }
    # Each call uses the first rate-limit slot after its backoff (0, 10, 20 and 0 seconds).
    assert [attempt["fetched_at"] / 1e6 for attempt in attempts[:4]] == [1, 12, 33, 34]
    assert (attempts[0]["http_status"], attempts[0]["body"]) == (None, None)


def test_inputs_are_url_encoded_and_api_key_is_omitted_from_repr(clock):
    requests = []
    client = Platform(
        api_key="made-up", transport=lambda *args: requests.append(args) or (200, "")
    )
    list(client.attempts(calls("inventory", "games", subject="../a&b ")))
    assert requests[0] == (
        "https://community.example/inventory/..%2Fa%26b%20?count=50",
        10,
    )
    assert "key=made-up" in requests[1][0] and requests[1][1] == 15
    assert "made-up" not in repr(client)


@pytest.mark.parametrize("mistake", [{"levle": "{subject}"}, {"level": "{account}"}])
def test_rejects_invalid_endpoint_or_url_template(mistake):
    with pytest.raises(ValueError):
        Platform(urls=platform.ENDPOINT_URLS | mistake)


def test_http_error_returns_status_and_body(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO("später".encode())
        )

    monkeypatch.setattr(platform, "urlopen", raise_http_error)
    assert platform.http_get("https://community.example/", 1) == (429, "später")


def test_deduplicates_account_requests_per_session_and_fans_out_responses(
    spark, tmp_path
):
    log_path = tmp_path / "calls.log"

    def transport(url, timeout):
        with open(log_path, "a") as log_file:
            log_file.write(url + "\n")
        payload = (
            {"success": 1, "accountid": "7"}
            if url == "vanity/ann"
            else {"player_level": 3}
        )
        return 200, json.dumps({"response": payload})

    account_inputs = [
        "7",
        "community.example/id/ann",
        "community.example/id/nobody",
        None,
        "7",
    ]
    rows = [
        {"session_id": 1, "parse_time": day(1), "input_pos": pos, "account_input": text}
        for pos, text in enumerate(account_inputs)
    ]
    urls = {endpoint: endpoint + "/{subject}" for endpoint in ENDPOINTS}
    landing = LandingZone(spark, str(tmp_path))
    client = Platform(
        urls=urls, calls_per_second=1000, connections=2, transport=transport
    )
    fetch_and_land(make_df(spark, INPUTS, rows * 2), client, landing)

    expected = [
        "vanity/ann",
        "vanity/nobody",
        *(f"{name}/7" for name in ACCOUNT_ENDPOINTS),
    ]
    assert sorted(log_path.read_text().split()) == sorted(expected)
    response_counts = collect_sorted_rows(
        landing.answers().groupBy("input_pos").count()
    )
    assert response_counts == [(0, 4), (1, 5), (2, 1), (4, 4)]
    observations_df = build_observations(landing.lists(), landing.answers())
    levels = collect_sorted_rows(observations_df, "input_pos", "account_level")
    assert levels == [(0, 3), (1, 3), (2, None), (3, None), (4, 3)]

    with pytest.raises(FileExistsError):
        fetch_and_land(make_df(spark, INPUTS, rows[:1]), client, landing)


def recordings(spark, **bodies):
    """Build a DataFrame with one recorded response for account 7 per given endpoint."""
    base_row = {
        "lookup_key": "7",
        "recorded_at": day(1),
        "latency_ms": 5,
        "http_status": 200,
    }
    rows = [
        {"recording_id": recording_id, "endpoint": endpoint, "body": body, **base_row}
        for recording_id, (endpoint, body) in enumerate(bodies.items())
    ]
    return make_df(spark, RECORDINGS, rows)


def test_fetched_responses_are_gzipped_and_read_with_uncompressed_files(
    spark, tmp_path
):
    body = json.dumps(
        [{"appid": app_id, "name": "Spaß"} for app_id in range(500)], ensure_ascii=False
    )
    landing = LandingZone(spark, str(tmp_path))
    uncompressed_row = {
        "session_id": 1,
        "input_pos": 0,
        "endpoint": "games",
        "fetched_at": day(1),
    }
    landing.land_answers(
        make_df(spark, RESPONSES, [{**uncompressed_row, "body": "{}"}])
    )
    input_row = {
        "session_id": 2,
        "parse_time": day(2),
        "input_pos": 0,
        "account_input": "7",
    }
    replay_client = RecordedPlatform(recordings(spark, games=body))
    fetch_and_land(make_df(spark, INPUTS, [input_row]), replay_client, landing)

    (part_file,) = tmp_path.glob(
        "api_responses/session_id=2/endpoint_group=games/part-*"
    )
    assert part_file.stat().st_size < len(body) / 4
    assert json.loads(gzip.decompress(part_file.read_bytes()))["body"] == body
    assert collect_sorted_rows(landing.answers("games"), "session_id", "body") == [
        (1, "{}"),
        (2, body),
    ]


def test_replay_does_not_read_bodies_of_other_endpoints(spark):
    guarded_body = F.when(F.col("endpoint") == "level", F.col("body")).otherwise(
        F.raise_error("read")
    )
    recordings_df = materialize(recordings(spark, level="3", games="[]")).withColumn(
        "body", guarded_body
    )
    schema = "session_id long, parse_time timestamp, subject string, endpoint string"
    requests_df = spark.createDataFrame([(1, day(2), "7", "level")], schema)
    assert collect_sorted_rows(
        RecordedPlatform(recordings_df).call(requests_df), "endpoint", "body"
    ) == [("level", "3")]
