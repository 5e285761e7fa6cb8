"""Fetch commercial records from HTTP endpoints. Requests run concurrently on the executors."""

import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from itertools import batched
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cohorta.errors import SourceValidationError
from cohorta.model import utc_now
from cohorta.operators import responses
from cohorta.operators.quality import first_failure
from cohorta.runtime import materialize
from cohorta.schema import API_RESPONSES, COMMERCIAL


class HttpRequest(NamedTuple):
    """A single attempt to GET a URL."""

    url: str
    attempt_no: int
    timeout: float


# A transport sends a request and returns (status, body), or raises OSError if there is no response.
Transport = Callable[[HttpRequest], tuple[int, str | None]]


@dataclass(frozen=True)
class FetchSettings:
    """Maximum attempts per endpoint, request timeout and retry delay in seconds, and concurrent requests per task."""

    max_attempts: int = responses.MAX_ATTEMPTS
    timeout: float = 5.0
    pause: float = 2.0
    concurrent_calls: int = 16


def http_get(call: HttpRequest) -> tuple[int, str | None]:
    """Send a GET request (the default transport). URLs with no status, such as ``file:``, return 200 if they open."""
    try:
        with urlopen(call.url, timeout=call.timeout) as response:
            body = response.read().decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )
            return response.status or responses.HTTP_OK, body
    except HTTPError as error:
        return error.code, None


def fetch_with_retries(
    url: str, settings: FetchSettings, transport: Transport
) -> list[dict]:
    """Request a URL until it returns status 200 or ``max_attempts`` is reached, and return the attempt log."""
    attempts = []
    for attempt_no in range(1, settings.max_attempts + 1):
        if attempts:
            time.sleep(settings.pause)
        try:
            status, body = transport(HttpRequest(url, attempt_no, settings.timeout))
        except (OSError, HTTPException):
            status, body = None, None
        attempts.append(
            {
                "attempt_no": attempt_no,
                "fetched_at": utc_now(),
                "http_status": status,
                "body": body,
            }
        )
        if status == responses.HTTP_OK:
            break
    return attempts


def fetch_responses(
    endpoints_df: DataFrame,
    settings: FetchSettings = FetchSettings(),
    transport: Transport = http_get,
) -> DataFrame:
    """Fetch the ``url`` of each ``delivery_id`` and return a log of all attempts.

    The log is materialized before it is returned, so downstream actions never resend a request.
    """
    output_schema = API_RESPONSES[1:]
    arrow_schema = to_arrow_schema(output_schema)

    def fetch_endpoint(endpoint: dict) -> list[dict]:
        return [
            endpoint | attempt
            for attempt in fetch_with_retries(endpoint["url"], settings, transport)
        ]

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = (endpoint for batch in batches for endpoint in batch.to_pylist())
        with ThreadPoolExecutor(settings.concurrent_calls) as pool:
            # Process endpoints in chunks to limit the number of response bodies a task holds in memory.
            for chunk in batched(endpoints, 4 * settings.concurrent_calls):
                records = [
                    attempt
                    for attempts in pool.map(fetch_endpoint, chunk)
                    for attempt in attempts
                ]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # URLs are small but expensive to fetch, so repartition across all cores regardless of input size.
    num_cores = endpoints_df.sparkSession.sparkContext.defaultParallelism
    attempts_df = (
        endpoints_df.select("delivery_id", "url")
        .repartition(num_cores, "delivery_id")
        .mapInArrow(fetch_partition, output_schema)
    )
    return materialize(
        attempts_df.selectExpr("monotonically_increasing_id() AS response_id", "*"),
        "responses",
    )


def read_endpoints(
    endpoints_df: DataFrame,
    settings: FetchSettings = FetchSettings(),
    transport: Transport = http_get,
) -> DataFrame:
    """Read the commercial records from all endpoints into a single DataFrame.

    Raises ``ConnectionError`` if an endpoint never succeeds, and ``SourceValidationError`` if its response cannot be
    parsed or a field is missing from all of its records.
    """
    attempts_df = fetch_responses(endpoints_df, settings, transport)
    if (
        failure := responses.connection_failures(attempts_df, settings.max_attempts)
        .orderBy("delivery_id")
        .first()
    ):
        raise ConnectionError(
            f"the endpoint of delivery {failure.delivery_id} failed {failure.attempts} attempts"
        )
    payloads_df = responses.parse_response_bodies(
        attempts_df.where(f"http_status = {responses.HTTP_OK}")
    )
    validation_df = payloads_df.selectExpr(
        "delivery_id", f"{first_failure(**responses.PAYLOAD_FAULTS)} AS fault"
    )
    if (
        invalid_row := validation_df.where("fault IS NOT NULL")
        .orderBy("delivery_id")
        .first()
    ):
        raise SourceValidationError(
            f"the endpoint of delivery {invalid_row.delivery_id}", invalid_row.fault
        )
    return responses.explode_records(payloads_df).select(*COMMERCIAL.names)
