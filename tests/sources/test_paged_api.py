"""Tests for pagination with an unknown page count. Local files with synthetic pages mock the web API."""

from fareline.operators.frames import create_literal_df
from fareline.sources.paged_api import HttpPages, StoredPages, read_pages
from tests.support import collect_rows, collect_values, write_lines


def test_batched_pagination_stops_at_first_empty_missing_or_malformed_page(
    spark, tmp_path
):
    full_page = '[{"n": 1}, 5]'
    feeds = {
        1: [full_page] * 7 + ["[]", full_page],
        2: [full_page, full_page],
        3: [full_page, full_page[:-1], full_page],
        4: [],
    }
    for feed_id, bodies in feeds.items():
        for page_no, body in enumerate(bodies, 1):
            write_lines(tmp_path / f"{feed_id}-{page_no}.json", body)
    urls = {
        feed_id: f"{tmp_path.as_uri()}/{feed_id}-{{page}}.json" for feed_id in feeds
    }

    pages = read_pages(HttpPages(spark, urls, connections=2))
    assert collect_rows(pages.endings) == [
        (1, 8, "empty"),
        (2, 3, "missing"),
        (3, 2, "broken"),
        (4, 1, "missing"),
    ]
    assert collect_rows(pages.records) == [
        (feed_id, page_no, *record)
        for feed_id, page_count in ((1, 7), (2, 2), (3, 1))
        for page_no in range(1, page_count + 1)
        for record in ((1, '{"n":1}'), (2, None))
    ]


def test_reads_all_consecutive_pages_of_long_stored_feed(spark):
    stored_pages = [(1, page_no, "[{}]") for page_no in range(0, 1500)] + [
        (1, 2**40, "[{}]")
    ]
    source = StoredPages(
        create_literal_df(
            spark, stored_pages, "feed_id BIGINT, page_no BIGINT, body STRING"
        )
    )
    assert collect_values(read_pages(source, first_page=0).records, "page_no") == list(
        range(1500)
    )
