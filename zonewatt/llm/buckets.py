"""Shuffle many small records into buckets as compressed arrays, using less than half the space of a row per record.

Each record is a column of an int64 matrix whose first row holds the bucket IDs. A map task splits its records into
at most ``FAN_OUT`` groups, so arrays stay large regardless of the bucket count. Higher bucket counts need extra
shuffle stages, each splitting the groups further: two stages support a million buckets, and three a billion.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.batches import (
    Batches,
    Columns,
    map_batches,
    compress_ints,
    group_indices_by_label,
    decompress_ints,
)

PACKED_SCHEMA = "group long, fields array<binary>"
FAN_OUT = 1024
PORTION_RECORDS = 500_000


@dataclass(frozen=True)
class BucketShuffle:
    """A shuffle into ``count`` buckets. Map tasks call ``send``, and tasks after ``deliver`` call ``read_buckets``."""

    count: int

    def _spans(self) -> list[int]:
        """Return the number of buckets per group at each shuffle stage."""
        spans = [1]
        while spans[0] * FAN_OUT < self.count:
            spans.insert(0, spans[0] * FAN_OUT)
        return spans

    def send(self, records: np.ndarray) -> Columns:
        """Pack ``records`` into rows matching ``PACKED_SCHEMA``."""
        return _pack_records(records, self._spans()[0])

    def deliver(self, packed_df: DataFrame) -> DataFrame:
        """Shuffle the packed rows so that each bucket is contiguous within a single partition."""
        for span, next_span in pairwise(self._spans()):
            # Parts of a group can be split independently, so salt each group across as many tasks as it has buckets.
            salted_df = packed_df.withColumn(
                "sender", F.spark_partition_id() % span
            ).repartition("group", "sender")
            packed_df = map_batches(
                salted_df.sortWithinPartitions("group"),
                PACKED_SCHEMA,
                _split_groups,
                next_span,
            )
        return packed_df.repartition("group").sortWithinPartitions("group")


def read_buckets(batches: Batches) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each bucket ID in a partition with an iterator over size-limited chunks of its records."""
    for group, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("group")
    ):
        yield group, _iter_record_chunks(rows)


def _pack_records(records: np.ndarray, span: int) -> Columns:
    groups, indices = group_indices_by_label(records[0] // span)
    return {
        "group": groups,
        "fields": [
            [compress_ints(field[idx], np.int64) for field in records]
            for idx in indices
        ],
    }


def _iter_record_chunks(rows: Iterator[dict]) -> Iterator[np.ndarray]:
    buffer, record_count = [], 0
    for row in rows:
        buffer.append(
            np.stack([decompress_ints(field, np.int64) for field in row["fields"]])
        )
        record_count += buffer[-1].shape[1]
        if record_count >= PORTION_RECORDS:
            yield np.hstack(buffer)
            buffer, record_count = [], 0
    if buffer:
        yield np.hstack(buffer)


def _split_groups(batches: Batches, span: int) -> Iterator[Columns]:
    for _, chunks in read_buckets(batches):
        for records in chunks:
            yield _pack_records(records, span)
