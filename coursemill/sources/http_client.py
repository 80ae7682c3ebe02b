"""Executor-side HTTP client that fetches a partition's keys and records every attempt."""

import json
import secrets
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import islice
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa

SendFn = Callable[[str, Mapping[str, str]], tuple[int | None, str | None]]

TIMEOUT_SECONDS = 60
ATTEMPT_SCHEMA = """
    fetch_id bigint, request_key string, fetched_at timestamp_ntz, http_status int, body string"""
ATTEMPT_ARROW_TYPE = pa.struct(
    {
        "fetch_id": pa.int64(),
        "request_key": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


def send(url: str, headers: Mapping[str, str]) -> tuple[int | None, str | None]:
    """Send a GET request and return ``(status, body)``, or ``(None, None)`` on no response."""
    try:
        with urlopen(
            Request(url, headers=dict(headers)), timeout=TIMEOUT_SECONDS
        ) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except HTTPError as error:
        return error.code, error.reason
    except (OSError, HTTPException):
        return None, None


def _is_retryable(status: int | None, body: str | None) -> bool:
    if status != HTTPStatus.OK:
        transient_statuses = (
            None,
            HTTPStatus.UNAUTHORIZED,
            HTTPStatus.TOO_MANY_REQUESTS,
        )
        return (
            status in transient_statuses or status >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
    try:
        json.loads(body or "")
    except ValueError:
        return True
    return False


@dataclass
class HttpClient:
    """A client that fetches keys sequentially, with retries and token refresh."""

    url: str
    authorize: Callable[[], Mapping[str, str]]
    send: SendFn
    renew_every: int
    max_attempts: int
    backoff_seconds: float
    headers: Mapping[str, str] | None = None

    def fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch each key and yield the attempts, buffering at most ``renew_every`` keys' bodies."""
        keys = (key for batch in batches for key in batch.column(0).to_pylist())
        while chunk := list(islice(keys, self.renew_every)):
            self.headers = self.authorize()
            attempts = [attempt for key in chunk for attempt in self._attempts(key)]
            yield pa.RecordBatch.from_struct_array(
                pa.array(attempts, ATTEMPT_ARROW_TYPE)
            )

    def _attempts(self, key: str) -> Iterator[tuple]:
        # IDs increase with each retry of a key; a random base avoids collisions across tasks.
        base_id = secrets.randbits(62)
        for attempt in range(self.max_attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status, body = self.send(
                self.url.format(key=quote(key, safe="")), self.headers
            )
            yield base_id + attempt, key, datetime.now(UTC).replace(
                tzinfo=None
            ), status, body
            if not _is_retryable(status, body):
                return
            if status == HTTPStatus.UNAUTHORIZED:
                self.headers = self.authorize()
