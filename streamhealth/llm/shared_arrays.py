"""Broadcast large arrays so that all Python workers on an executor share one memory-mapped copy."""

import secrets
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark import Broadcast, SparkContext

_CHUNK_BYTES = 16 << 20
# The 7-byte pickle header plus the marker keeps the data that follows 8-byte aligned.
_MARKER_BYTES = 17


class SharedArrays:
    """Indexed groups of 64-bit arrays, packed into a few flat chunks and broadcast.

    Attributes:
        pieces: the chunk index of each group, or -1 if the group was not provided.
        edges: for each group, the start offset of each array in its chunk, then the end offset.
    """

    def __init__(
        self,
        context: SparkContext,
        groups: Iterable[tuple[int, Sequence[bytes]]],
        group_count: int,
        array_count: int,
    ) -> None:
        self.pieces = np.full(group_count, -1)
        self.edges = np.zeros((group_count, array_count + 1), np.int64)
        self._marker = secrets.token_bytes(_MARKER_BYTES)
        self._pieces: list[tuple[Broadcast, int]] = []
        self._opened: dict[int, np.ndarray] = {}
        buffer = bytearray()
        for group_id, arrays in groups:
            offsets = [len(buffer) // 8]
            for array in arrays:
                buffer += array
                offsets.append(len(buffer) // 8)
            self.pieces[group_id], self.edges[group_id] = len(self._pieces), offsets
            if len(buffer) >= _CHUNK_BYTES:
                self._send(context, buffer)
        self._send(context, buffer)

    def piece(self, chunk_id: int) -> np.ndarray:
        """Return a chunk as a flat array. Call this from within a task."""
        if chunk_id not in self._opened:
            self._opened[chunk_id] = self._open(*self._pieces[chunk_id])
        return self._opened[chunk_id]

    def _send(self, context: SparkContext, buffer: bytearray) -> None:
        self._pieces.append(
            (context.broadcast(self._marker + buffer), len(buffer) // 8)
        )
        buffer.clear()

    def _open(self, broadcast: Broadcast, count: int) -> np.ndarray:
        """Memory-map the executor's broadcast file to avoid loading a copy in every worker.

        Falls back to loading the value when there is no such file, as with Spark I/O encryption.
        """
        if path := getattr(broadcast, "_path", None):
            mapped_bytes = np.asarray(np.memmap(path, np.uint8, "r"))
            if (start := mapped_bytes[:64].tobytes().find(self._marker)) >= 0:
                return np.frombuffer(
                    mapped_bytes, np.uint64, count, start + _MARKER_BYTES
                )
        return np.frombuffer(broadcast.value, np.uint64, count, _MARKER_BYTES)
