"""Transports for fetching responses from the feed.

A transport takes a DataFrame of requests, each with a `pull_id`, `league_id` and `endpoint`, and
returns the same rows with `http_status`, `body` and `fetched_at`. It keeps each pull in one
partition, so the pull is written to one file and a stream never reads a partial pull. Failed
requests are returned as ordinary response rows.
"""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from touchline.operators.joins import may_broadcast, split_by_bloom_filter
from touchline.operators.ranking import latest_per_key
from touchline.schemas import to_ddl
from touchline.session import staged
from touchline.sources.dataset import RESPONSE_WRITE_OPTIONS

Transport = Callable[[DataFrame], DataFrame]
HttpResult = tuple[int | None, str | None]

_RESPONSE_COLUMNS = {"http_status": "int", "body": "string", "fetched_at": "timestamp"}
_RESPONSE_ARROW_TYPES = (pa.int32(), pa.string(), pa.timestamp("us", "UTC"))
_RESPONSES_PER_BATCH = 100


def http_get(url: str, timeout: float) -> HttpResult:
    """Send a GET request and return its status and body; both None if no full response arrives.

    If the body is invalid in its declared charset, it is None rather than decoded lossily.
    """
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            status = response.status or 200
            raw_body = response.read()
    except (OSError, http.client.HTTPException):
        return None, None
    try:
        return status, raw_body.decode(response.headers.get_content_charset("utf-8"))
    except (UnicodeError, LookupError):
        return status, None


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests from the executors, at most `connections` at a time.

    `url_template` may use any request column, as in `https://feed.example/{league_id}/{endpoint}`.
    Timeouts, throttling and server errors are retried with exponential backoff.
    """

    url_template: str
    connections: int = 16
    timeout: float = 30.0
    retries: int = 2
    pause: float = 1.0
    get: Callable[[str, float], HttpResult] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        schema = to_ddl({**dict(requests.dtypes), **_RESPONSE_COLUMNS})
        return requests.repartition(self.connections, "pull_id").mapInArrow(
            self._answer, schema
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                responses = [
                    (*self._ask(request), datetime.now(UTC))
                    for request in chunk.to_pylist()
                ]
                for name, dtype, values in zip(
                    _RESPONSE_COLUMNS, _RESPONSE_ARROW_TYPES, zip(*responses)
                ):
                    chunk = chunk.append_column(name, pa.array(values, dtype))
                yield chunk

    def _ask(self, request: dict) -> HttpResult:
        url = self.url_template.format(**request)
        status, body = self.get(url, self.timeout)
        for retry in range(self.retries):
            if status is not None and status != 429 and status < 500:
                break
            time.sleep(self.pause * 2**retry)
            status, body = self.get(url, self.timeout)
        return status, body


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the latest recorded response for each request, or returns 404 if there is none.

    Responses are joined on the `key` columns, so the recording can be any size. The latest
    responses are staged once, sorted by key, and each call reads only the requested key range.
    """

    responses: DataFrame
    key: Sequence[str]

    @cached_property
    def _latest(self) -> DataFrame:
        order_by = ["fetched_at", "response_id"]
        # Find the latest ids without reading bodies, to avoid sorting most superseded bodies.
        latest_ids = latest_per_key(
            self.responses.select(*self.key, *order_by), self.key, order_by
        )
        candidates, _ = split_by_bloom_filter(self.responses, latest_ids, "response_id")
        latest = latest_per_key(candidates, self.key, order_by).select(
            *self.key, *_RESPONSE_COLUMNS
        )
        return staged(
            latest.sortWithinPartitions(*self.key),
            "recording",
            **RESPONSE_WRITE_OPTIONS
        )

    def __call__(self, requests: DataFrame) -> DataFrame:
        join_keys = list(self.key)
        first_key = col(self.key[0])
        count, *key_bounds = requests.agg(
            F.count("*"), F.min(first_key), F.max(first_key)
        ).first()
        recorded = self._latest.where(first_key.between(*key_bounds))
        # Without a hint, Spark might broadcast the bodies, which are far larger once decompressed.
        join_strategy = (
            "broadcast" if may_broadcast(requests.sparkSession, count) else "merge"
        )
        matched = requests.hint(join_strategy).join(recorded, join_keys)
        unmatched = requests.join(
            recorded.select(*join_keys).hint("merge"), join_keys, "left_anti"
        ).withColumns({"http_status": lit(404), "fetched_at": current_timestamp()})
        return matched.unionByName(unmatched, allowMissingColumns=True).repartition(
            "pull_id"
        )
