"""Read a paginated JSON API that does not report its page count.

A feed is one paginated endpoint. Pages are fetched in batches of increasing size, in parallel on the executors,
until each feed reaches a missing, malformed or empty page. Any later pages are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    lit,
    min_by,
    posexplode,
    sequence,
    when,
)

from fareline.operators.frames import (
    create_literal_df,
    register_module_by_value,
    repartition_for_parallelism,
)
from fareline.operators.joins import join_lookup
from fareline.operators.json_records import with_json_objects
from fareline.operators.unions import union_all
from fareline.storage import materialize

register_module_by_value(__name__)


class PageSource(Protocol):
    """Interface for fetching pages by page number."""

    def feeds(self) -> DataFrame:
        """Return one row per feed, with its ``feed_id``."""

    def wave_size(self, batch_index: int) -> int:
        """Return the number of pages to request per feed in the given zero-based batch."""

    def fetch(self, feeds_df: DataFrame, page_range: range) -> DataFrame:
        """Return (feed_id, page_no, body) for each requested page that exists."""


@dataclass(frozen=True)
class StoredPages:
    """Page source backed by a table of recorded (feed_id, page_no, body) responses."""

    pages: DataFrame

    def feeds(self) -> DataFrame:
        return materialize(self.pages.select("feed_id").distinct(), "feeds")

    def wave_size(self, batch_index: int) -> int:
        # Each batch costs a scan, while requesting pages past the end is free, so use a few large batches.
        return 1024 ** (batch_index + 1)

    def fetch(self, feeds_df: DataFrame, page_range: range) -> DataFrame:
        pages_df = self.pages.where(
            col("page_no").between(page_range[0], page_range[-1])
        )
        return join_lookup(
            repartition_for_parallelism(pages_df, "feed_id", "page_no"),
            feeds_df,
            "feed_id",
            "left_semi",
        )


@dataclass(frozen=True)
class HttpPages:
    """Page source backed by an HTTP API. ``urls`` maps each feed ID to a URL with a ``{page}`` placeholder.

    A 404 response is treated as a missing page. Any other error fails the task, and Spark retries it.
    """

    spark: SparkSession
    urls: Mapping[int, str]
    connections: int = 16
    timeout_seconds: float = 60

    def feeds(self) -> DataFrame:
        return self._addresses().select("feed_id")

    def wave_size(self, batch_index: int) -> int:
        return min(self.connections << batch_index, 1 << 14)

    def fetch(self, feeds_df: DataFrame, page_range: range) -> DataFrame:
        timeout = self.timeout_seconds

        def download_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for feed_id, url, page_no in batch.itertuples(index=False):
                    body = _fetch_page(url.replace("{page}", str(page_no)), timeout)
                    if body is not None:
                        yield pd.DataFrame(
                            {"feed_id": [feed_id], "page_no": [page_no], "body": [body]}
                        )

        page_numbers = explode(sequence(lit(page_range[0]), lit(page_range[-1]))).alias(
            "page_no"
        )
        requests_df = (
            self._addresses()
            .join(feeds_df, "feed_id", "left_semi")
            .select("feed_id", "url", page_numbers)
        )
        requests_df = requests_df.repartition(self.connections, "feed_id", "page_no")
        return requests_df.mapInPandas(
            download_pages, "feed_id BIGINT, page_no BIGINT, body STRING"
        )

    def _addresses(self) -> DataFrame:
        return create_literal_df(
            self.spark, self.urls.items(), "feed_id BIGINT, url STRING"
        )


@dataclass(frozen=True)
class PagedRecords:
    """The records read from all feeds, and where and why pagination stopped.

    ``records`` has feed_id, page_no, record_no and the ``record`` as a JSON string (null if it is not an object).
    ``endings`` has each feed's ``end_page`` (exclusive) and its stop reason, ``ending``: empty, missing or broken.
    """

    records: DataFrame
    endings: DataFrame


def read_pages(source: PageSource, first_page: int = 1) -> PagedRecords:
    """Read every feed to its end. Each batch is materialized, so no page is requested twice."""
    response_dfs, ending_dfs = [], []
    active_feeds_df = source.feeds()
    next_page = first_page
    while not response_dfs or not active_feeds_df.isEmpty():
        page_range = range(next_page, next_page + source.wave_size(len(response_dfs)))
        response_dfs.append(
            materialize(
                _parse_pages(source.fetch(active_feeds_df, page_range)), "pages"
            )
        )
        end_pages_df = materialize(
            _find_end_pages(active_feeds_df, response_dfs[-1], page_range.start),
            "stops",
        )
        ending_dfs.append(end_pages_df.where(col("end_page") < page_range.stop))
        active_feeds_df = end_pages_df.where(col("end_page") == page_range.stop).select(
            "feed_id"
        )
        next_page = page_range.stop

    all_endings_df = union_all(ending_dfs)
    valid_pages_df = join_lookup(
        union_all(response_dfs), all_endings_df, "feed_id", "inner"
    ).where("page_no < end_page")
    records_df = valid_pages_df.select(
        "feed_id", "page_no", posexplode("records").alias("record_no", "record")
    )
    return PagedRecords(
        records_df.withColumn("record_no", col("record_no") + 1), all_endings_df
    )


def _parse_pages(pages_df: DataFrame) -> DataFrame:
    parsed_df = with_json_objects(pages_df, "records", col("body"))
    return parsed_df.select(
        "feed_id", "page_no", "records", array_size("records").alias("record_count")
    )


def _find_end_pages(
    feeds_df: DataFrame, response_df: DataFrame, first_page: int
) -> DataFrame:
    """Find each feed's end page. Only the batch's first page and pages following a non-empty page are candidates."""
    next_pages_df = response_df.where("record_count > 0").selectExpr(
        "feed_id", "page_no + 1 AS page_no"
    )
    candidates_df = feeds_df.withColumn("page_no", lit(first_page)).unionByName(
        next_pages_df
    )
    joined_df = candidates_df.join(
        response_df.withColumn("answered", lit(True)), ["feed_id", "page_no"], "left"
    )
    stop_reason = (
        when(col("answered").isNull(), "missing")
        .when(col("record_count").isNull(), "broken")
        .when(col("record_count") == 0, "empty")
    )
    endings_by_feed = (
        joined_df.withColumn("ending", stop_reason)
        .where("ending IS NOT NULL")
        .groupBy("feed_id")
    )
    return endings_by_feed.agg(
        F.min("page_no").alias("end_page"), min_by("ending", "page_no").alias("ending")
    )


def _fetch_page(url: str, timeout: float) -> str | None:
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.read().decode()
    except HTTPError as error:
        if error.code != HTTPStatus.NOT_FOUND:
            raise
    except URLError as error:
        if not isinstance(error.reason, FileNotFoundError):
            raise
    return None
