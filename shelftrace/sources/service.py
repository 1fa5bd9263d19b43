"""Fetch product documents from the product service with bounded concurrency and timeouts.

A client is any picklable callable ``client(request, timeout) -> (status_code, body)``. The request
is one work-list row as a dict, with at least ``marketplace``, ``domain_id`` and ``asin``. A client
should time out after ``timeout`` seconds: until it does, its call still counts as in flight.
"""

import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import islice
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelftrace.operators.documents import latest_per_listing
from shelftrace.schemas import (
    INT,
    LISTING_KEY,
    LONG,
    STRING,
    TIMESTAMP,
    extended,
    struct,
)
from shelftrace.storage import get_qualified_uri

Request = dict[str, Any]
Answer = tuple[int | None, str | None]
Client = Callable[[Request, float], Answer]

FETCHED_SCHEMA = struct(
    marketplace=STRING,
    domain_id=LONG,
    asin=STRING,
    status_code=INT,
    body=STRING,
    fetched_at=TIMESTAMP,
)
LANDED_SCHEMA = extended(FETCHED_SCHEMA, response_id=LONG)

# Response bodies can be large, so tasks emit them in small batches.
_RESPONSES_PER_BATCH = 256
_CHARS_PER_JOURNAL_FILE = 2**24


@dataclass(frozen=True)
class FetchLimits:
    """Limit fetching to ``tasks * requests_per_task`` concurrent requests of ``timeout`` seconds.

    A task flushes to its journal on the first response received at least ``journal_every`` seconds
    after the previous flush.
    """

    tasks: int = 8
    requests_per_task: int = 4
    timeout: float = 30.0
    journal_every: float = 10.0


@dataclass(frozen=True)
class HttpClient:
    """Fetch one product from ``endpoint``, keeping the key out of columns, plans and messages."""

    endpoint: str
    access_key: str = field(repr=False)

    def __call__(self, request: Request, timeout: float) -> Answer:
        query = {
            "key": self.access_key,
            "domain": request["domain_id"],
            "asin": request["asin"],
        }
        url = f"{self.endpoint}?{urllib.parse.urlencode(query)}"
        deadline, chunks = time.monotonic() + timeout, []
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            # The socket timeout applies per read, so a slow response needs an overall deadline.
            while chunk := response.read1():
                if time.monotonic() > deadline:
                    raise TimeoutError(f"no complete answer within {timeout} s")
                chunks.append(chunk)
        body = b"".join(chunks).decode(errors="replace")
        if response.status != 200:
            # Redact the access key, since error pages often echo the request URL.
            for secret in {self.access_key, urllib.parse.quote_plus(self.access_key)}:
                body = body.replace(secret, "***")
        return response.status, body


def with_recorded_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each request to its listing's latest landed response for :func:`replay_client`."""
    latest = latest_per_listing(responses).select(*LISTING_KEY, "status_code", "body")
    recorded = latest.toDF(*LISTING_KEY, "recorded_status", "recorded_body")
    return requests.join(recorded, LISTING_KEY, "left")


def replay_client(request: Request, timeout: float) -> Answer:
    """Return the recorded response for dry runs. An unrecorded listing is a transport error."""
    return request["recorded_status"], request["recorded_body"]


def _build_response(request: Request, future: Future) -> Request:
    # Treat any failure as a transport error. Drop its message, which may contain the access key.
    status_code, body = (
        future.result() if future.done() and not future.exception() else (None, None)
    )
    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    return {**request, "status_code": status_code, "body": body, "fetched_at": now}


def _fetch_responses(
    requests: Iterable[Request], client: Client, limits: FetchLimits
) -> Iterator[Request]:
    """Submit each request only once a thread is free, so queueing never consumes its timeout."""
    pool = ThreadPoolExecutor(limits.requests_per_task)
    pending: dict[Future, tuple[Request, float]] = {}
    in_flight: set[Future] = set()

    def poll_responses() -> Iterator[Request]:
        remaining = (deadline - time.monotonic() for _, deadline in pending.values())
        completed, _ = wait(in_flight, min(remaining, default=None), FIRST_COMPLETED)
        in_flight.difference_update(completed)
        for future, (request, deadline) in list(pending.items()):
            if future.done() or deadline <= time.monotonic():
                del pending[future]
                yield _build_response(request, future)

    try:
        for request in requests:
            while len(in_flight) == limits.requests_per_task:
                yield from poll_responses()
            future = pool.submit(client, request, limits.timeout)
            in_flight.add(future)
            pending[future] = request, time.monotonic() + limits.timeout
        while pending:
            yield from poll_responses()
    finally:
        pool.shutdown(wait=False)


def fetch_products(
    requests: DataFrame, client: Client, limits: FetchLimits = FetchLimits()
) -> DataFrame:
    """Return one response per request, with a null status if the request raises or times out.

    Every action on the result calls the service again, so write it out and read that instead.
    """
    schema = to_arrow_schema(FETCHED_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = _fetch_responses(
            (row for batch in batches for row in batch.to_pylist()), client, limits
        )
        while rows := list(islice(responses, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return requests.repartition(limits.tasks).mapInArrow(
        fetch_partition, FETCHED_SCHEMA
    )


class _Journal:
    """The saved responses of one task, stored as atomically written Parquet files."""

    def __init__(self, uri: str):
        self.files, self.folder = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        self.files.create_dir(self.folder)

    def answered(self) -> set[int]:
        entries = self.files.get_file_info(FileSelector(self.folder))
        if not (
            paths := [entry.path for entry in entries if entry.extension == "parquet"]
        ):
            return set()
        (ids,) = pq.read_table(
            paths, columns=["response_id"], filesystem=self.files
        ).columns
        return set(ids.to_pylist())

    def save(self, responses: list[Request]) -> None:
        name = uuid.uuid4().hex
        table = pa.Table.from_pylist(responses, to_arrow_schema(LANDED_SCHEMA))
        pq.write_table(table, f"{self.folder}/_{name}", filesystem=self.files)
        self.files.move(f"{self.folder}/_{name}", f"{self.folder}/{name}.parquet")


def _batch_responses(
    responses: Iterable[Request], flush_seconds: float
) -> Iterator[list[Request]]:
    buffer = []
    size = 0
    flush_at = time.monotonic() + flush_seconds
    for response in responses:
        buffer.append({name: response[name] for name in LANDED_SCHEMA.names})
        size += len(response["body"] or "") + len(response["asin"])
        if size >= _CHARS_PER_JOURNAL_FILE or time.monotonic() >= flush_at:
            yield buffer
            buffer = []
            size = 0
            flush_at = time.monotonic() + flush_seconds
    if buffer:
        yield buffer


def fetch_into_journal(
    requests: DataFrame,
    client: Client,
    journal_path: str,
    limits: FetchLimits = FetchLimits(),
) -> None:
    """Send stored ``requests``, each with a ``response_id``, and save the responses incrementally.

    Each task writes to its own folder under ``journal_path``. A retried task skips requests whose
    responses are already saved. Executors open the folder with ``pyarrow.fs``, which must support
    its file system.
    """
    folder = (
        f"{get_qualified_uri(requests.sparkSession, journal_path)}/{uuid.uuid4().hex}"
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        journal = _Journal(f"{folder}-{TaskContext.get().partitionId()}")
        saved_ids = journal.answered()
        rows = (row for batch in batches for row in batch.to_pylist())
        pending = (row for row in rows if row["response_id"] not in saved_ids)
        for responses in _batch_responses(
            _fetch_responses(pending, client, limits), limits.journal_every
        ):
            journal.save(responses)
        yield from ()

    fetch_df = requests.repartition(limits.tasks).mapInArrow(
        fetch_partition, LANDED_SCHEMA
    )
    fetch_df.write.format("noop").mode("append").save()
