"""Fixture for producing batches of messages to a test topic."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pytest

from fareline.operators.frames import create_literal_df
from fareline.sources.datasets import MESSAGE_COLUMNS
from fareline.storage import scratch_folder
from fareline.streaming.consumers import Consumer
from fareline.streaming.topics import FolderTopic, StartPosition
from tests.support import parse_time


@dataclass
class TopicProducer:
    """Appends payloads to a topic with increasing offsets."""

    topic: FolderTopic
    next_offset: int = 0

    def send(
        self, payloads: Iterable[str | None], logged_at: str = "2025-11-01"
    ) -> None:
        """Append the payloads to the topic as a single file."""
        rows = [
            (offset, parse_time(logged_at), payload)
            for offset, payload in enumerate(payloads, self.next_offset)
        ]
        self.topic.append(
            create_literal_df(self.topic.spark, rows, MESSAGE_COLUMNS).coalesce(1)
        )
        self.next_offset += len(rows)

    def new_consumer(
        self, start: StartPosition | None = None, every: str | None = None
    ) -> Consumer:
        """Create a consumer with a fresh checkpoint location."""
        return Consumer(
            self.topic,
            scratch_folder(self.topic.spark, "progress"),
            start or StartPosition(),
            every,
        )


@pytest.fixture
def feed(spark, tmp_path) -> TopicProducer:
    """Return a producer for a topic that does not exist yet."""
    return TopicProducer(FolderTopic(spark, str(tmp_path / "topic")))
