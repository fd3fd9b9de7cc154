"""Shuffle small fixed-width records to target partitions in packed batches instead of row by row.

An input block's records would otherwise scatter across all targets, whose number grows with the
corpus. Instead, each block is split at most ``FAN_OUT`` ways. Batches for the same target range are
then merged and split again. This multi-stage shuffle keeps batches large and tasks small at any
scale.

Batches are byte-transposed: the first byte of every record, then the second, and so on. Bytes that
the records have in common form long runs, which shuffle compression almost entirely eliminates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.llm.word_lists import to_binary_array

FAN_OUT = 2048
PACKED_RECORDS_SCHEMA = "target long, records binary"


@dataclass(frozen=True)
class RecordPartitioner:
    """Partitions fixed-width records across ``targets`` target partitions.

    ``target_of`` maps records to ids in ``[0, targets)``. ``combine`` optionally merges records.
    """

    record: np.dtype
    targets: int
    target_of: Callable[[np.ndarray], np.ndarray]
    combine: Callable[[np.ndarray], np.ndarray] = np.asarray

    def parcels(self, records: np.ndarray, span: int | None = None) -> pa.RecordBatch:
        """Pack a task's records into one batch per range of ``span`` targets (default: widest)."""
        range_ids = self.target_of(records).astype(np.int64) // (
            span or self._spans()[0]
        )
        order = np.argsort(range_ids, kind="stable")
        starts = np.flatnonzero(np.diff(range_ids[order], prepend=-1))
        offsets = np.append(starts, len(records))
        width = self.record.itemsize
        record_bytes = records.take(order).view(np.uint8).reshape(-1, width)
        transposed = np.empty(record_bytes.size, np.uint8)
        for start, end in pairwise(offsets.tolist()):
            transposed[start * width : end * width].reshape(width, -1)[:] = (
                record_bytes[start:end].T
            )
        packed = to_binary_array(transposed, offsets * width).cast(pa.binary())
        return pa.record_batch({"target": range_ids[order[starts]], "records": packed})

    def unpacked(self, batches: pa.Table | pa.RecordBatch) -> np.ndarray:
        width, buffer = self.record.itemsize, bytearray()
        for batch in batches["records"]:
            buffer += (
                np.frombuffer(batch.as_buffer(), np.uint8)
                .reshape(width, -1)
                .T.tobytes()
            )
        return self.combine(np.frombuffer(buffer, self.record))

    def delivered(self, batches_df: DataFrame) -> DataFrame:
        """Shuffle and split the batches until each one belongs to a single ``target``."""
        spans = self._spans()
        for span, next_span in zip(spans, spans[1:]):
            # Salt each range into as many groups as it has targets, each about one target in size.
            salted_df = batches_df.withColumn(
                "lot", F.pmod(F.xxhash64("records"), F.lit(span))
            )
            batches_df = salted_df.groupBy("target", "lot").applyInArrow(
                self._splitter(next_span), PACKED_RECORDS_SCHEMA
            )
        return batches_df

    def _splitter(self, span: int) -> Callable[[pa.Table], pa.Table]:
        def split(group: pa.Table) -> pa.Table:
            return pa.table(self.parcels(self.unpacked(group), span))

        return split

    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * FAN_OUT < self.targets:
            spans.insert(0, spans[0] * FAN_OUT)
        return spans
