"""Replay an archived message log through streaming jobs for backfills."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.sources.topics import FolderTopic


def replay(
    messages: DataFrame,
    topic: FolderTopic,
    process_stream: Callable[[DataFrame], object],
    segments: int = 2,
) -> None:
    """Publish ``messages`` to the topic in consecutive offset ranges.

    ``process_stream`` is called with the topic's stream after each range, so the consumer stops
    and restarts between ranges and ``segments`` bounds the micro-batch size. Offsets that were
    already published are skipped, so a log can be replayed again after it has grown.
    """
    offset = F.col(topic.position)
    if (last_published := topic.last_position()) is not None:
        process_stream(topic.stream())
        messages = messages.filter(offset > last_published)
    min_offset, max_offset = messages.agg(F.min(offset), F.max(offset)).first()
    if min_offset is None:
        return
    boundaries = {
        min_offset - 1 + (max_offset - min_offset + 1) * i // segments
        for i in range(segments + 1)
    }
    for prev_end, end in pairwise(sorted(boundaries)):
        topic.publish(
            messages.filter(offset.between(prev_end + 1, end)),
            f"range-{prev_end + 1}-{end}",
        )
        process_stream(topic.stream())
