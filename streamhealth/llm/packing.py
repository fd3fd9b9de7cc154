"""Pack tokenized documents into fixed-length training sequences with minimal padding.

Only a length histogram is collected to the driver, where it is packed shortest-pack-first. The plan
specifies how many pieces of each length go to each pattern. Each piece is then assigned a position
based on its rank among pieces of the same length.

    plan = plan_packing(tokenize(docs, tokenizer_path, end_id), capacity=4096)
    sequences = plan.assemble(plan.place(plan.pieces()), pad_id=0)
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.frames import create_metadata_df
from streamhealth.llm.pack_patterns import Pattern, shortest_pack_first
from streamhealth.llm.rows import broadcast_if_small, restore_columns, stash_columns
from streamhealth.llm.tokenizing import ID_BYTES
from streamhealth.scratch import repartition_for_write, materialize

# Pieces of the same length are ranked in buckets. These are soft limits on the size of a bucket, in
# tokens and as a fraction of all pieces.
BUCKET_TOKENS = 16_000_000
_BUCKET_SHARE = 0.001

_SLOT_SCHEMA = (
    "length long, cell long, first_rank long, end_rank long, copies long,"
    " first_sequence long, first_offset long"
)


def plan_packing(
    tokens: DataFrame, capacity: int, max_padding: float = 0.01
) -> "PackingPlan":
    """Materialize the ``doc_id`` and ``ids`` of tokenized documents and build a packing plan.

    Each document fills as many full sequences as possible, and its remainder stays in one piece. If
    the sequence count exceeds the minimum by more than the ``max_padding`` fraction (for example,
    when every remainder is just over half a sequence), remainders are split at half the capacity,
    then at a quarter, and so on.

    Every row is treated as a document, even if its doc_id is null or duplicated. Documents without
    ids produce no pieces. Other columns are dropped, and empty input produces no sequences.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "the capacity must be positive, and the padding can't be negative"
        )
    doc_tokens = F.call_function("div", F.length("ids"), F.lit(ID_BYTES)).alias(
        "doc_tokens"
    )
    row_id = F.monotonically_increasing_id()
    doc_hash = F.xxhash64("doc_id", "ids")
    indexed_df = tokens.select(
        "doc_id", doc_hash.alias("identity"), row_id.alias("row"), doc_tokens, "ids"
    )
    tokens = materialize(indexed_df).filter(F.col("doc_tokens") > 0)
    remainder_stats = (
        tokens.groupBy((F.col("doc_tokens") % capacity).alias("rest"))
        .agg(F.count("*").alias("documents"), F.sum("doc_tokens").alias("tokens"))
        .collect()
    )
    total_tokens = sum(row.tokens for row in remainder_stats)
    full_sequences = (
        total_tokens - sum(row.rest * row.documents for row in remainder_stats)
    ) // capacity
    limit = capacity
    while True:
        histogram = Counter({capacity: full_sequences})
        for remainder, doc_count, _ in remainder_stats:
            histogram[limit] += remainder // limit * doc_count
            histogram[remainder % limit] += doc_count
        del histogram[0]
        plan = PackingPlan(
            tokens, capacity, limit, shortest_pack_first(histogram, capacity)
        )
        if (
            plan.sequences <= math.ceil(total_tokens * (1 + max_padding) / capacity)
            or limit == 1
        ):
            return plan
        limit //= 2


@dataclass(frozen=True)
class PackingPlan:
    """Packing ``patterns`` for materialized ``tokens``; remainders split every ``rest_limit`` ids."""

    tokens: DataFrame
    capacity: int
    rest_limit: int
    patterns: list[Pattern]

    @property
    def sequences(self) -> int:
        return sum(pattern.packs for pattern in self.patterns)

    def pieces(self) -> DataFrame:
        """Split documents into pieces with doc_id, doc_tokens, start, length and ids.

        Also returns two columns required by :meth:`place`: ``identity``, a hash shared by documents
        with the same doc_id and ids, and ``row``, which distinguishes those duplicates.
        """
        doc_tokens = F.col("doc_tokens")
        piece_index = F.col("number")
        num_full = F.call_function("div", doc_tokens, F.lit(self.capacity))
        num_pieces = num_full + F.ceil(doc_tokens % self.capacity / self.rest_limit)
        start = F.least(piece_index, num_full) * self.capacity
        start += F.greatest(piece_index - num_full, F.lit(0)) * self.rest_limit
        max_length = F.when(piece_index < num_full, self.capacity).otherwise(
            self.rest_limit
        )
        length = F.least(max_length, doc_tokens - start)
        ids = F.substring("ids", start * ID_BYTES + 1, length * ID_BYTES)
        return (
            self.tokens.withColumn(
                "number", F.explode(F.sequence(F.lit(0), num_pieces - 1))
            )
            .withColumns({"start": start, "length": length, "ids": ids})
            .select("doc_id", "identity", "row", "doc_tokens", "start", "length", "ids")
        )

    def place(self, pieces: DataFrame) -> DataFrame:
        """Add ``sequence_id`` and ``offset``, both contiguous from 0, to all of :meth:`pieces`.

        The pieces are shuffled once, so drop ``ids`` first if only their positions are needed.
        Pieces of equal length are ranked by content, so the packing is deterministic regardless of
        input order, file layout or partitioning.
        """
        spark = pieces.sparkSession
        piece_counts = Counter()
        slot_counts = Counter()
        for pattern in self.patterns:
            for length, copies in pattern.runs:
                piece_counts[length] += copies * pattern.packs
                slot_counts[length] += 1
        # Bin ranks into cells for the range join. As many cells as slots keeps the fan-out low.
        strides = {
            length: -(-piece_counts[length] // slot_counts[length])
            for length in piece_counts
        }
        max_bucket_pieces = piece_counts.total() * _BUCKET_SHARE + 1
        bucket_counts = {
            length: math.ceil(count / min(max_bucket_pieces, BUCKET_TOKENS / length))
            for length, count in piece_counts.items()
        }
        lengths_df = create_metadata_df(
            spark,
            (
                (length, bucket_counts[length], strides[length])
                for length in piece_counts
            ),
            "length long, buckets long, stride long",
        )
        working_cols = {
            name: F.col(name) for name in ("identity", "row", "start", "length")
        }
        df = stash_columns(pieces, **working_cols).join(
            F.broadcast(lengths_df), "length"
        )
        hot_keys_df = self._crowds(
            max(min(max_bucket_pieces, BUCKET_TOKENS / self.capacity), 1)
        )
        df = _rank_pieces_by_length(
            df.join(hot_keys_df, "identity", "left"), sum(bucket_counts.values())
        )
        df = df.withColumn("cell", F.call_function("div", "rank", "stride"))
        df = df.join(
            create_metadata_df(spark, self._slots(strides), _SLOT_SCHEMA),
            ["length", "cell"],
        )
        rank_in_slot = F.col("rank") - F.col("first_rank")
        return restore_columns(
            df.filter((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank"))),
            pieces.columns,
            sequence_id=F.col("first_sequence")
            + F.call_function("div", rank_in_slot, "copies"),
            offset=F.col("first_offset")
            + rank_in_slot % F.col("copies") * F.col("length"),
        )

    def assemble(self, placed_df: DataFrame, pad_id: int) -> DataFrame:
        """Return ``ids``, ``n_tokens`` (excluding padding) and ``pieces`` per ``sequence_id``.

        Piece offsets mark where attention masks and position ids reset. Sequences are padded to the
        capacity unless their length is a power of two, which already fits a shorter batch.
        """
        piece_metadata = F.struct("offset", "doc_id", "start", "length")
        sequences_df = placed_df.groupBy("sequence_id").agg(
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(piece_metadata)).alias("pieces"),
        )
        padded = F.rpad(
            "ids", self.capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        )
        is_power_of_two = F.bit_count("n_tokens") == 1
        return sequences_df.withColumn(
            "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded)
        )

    def _crowds(self, max_copies: float) -> DataFrame:
        """Find hot keys (documents with too many copies for one bucket) and their salt ``parts``."""
        num_salts = F.ceil(F.count("*") / max_copies).alias("parts")
        hot_keys_df = (
            self.tokens.groupBy("identity").agg(num_salts).filter(F.col("parts") > 1)
        )
        return broadcast_if_small(materialize(hot_keys_df))

    def _slots(self, strides: Mapping[int, int]) -> Iterator[tuple[int, ...]]:
        """Yield the rank range assigned to each run of each pattern, once per overlapping cell."""
        next_rank, sequence_id = Counter(), 0
        for pattern in self.patterns:
            offset = 0
            for length, copies in pattern.runs:
                first_rank = next_rank[length]
                end_rank = next_rank[length] + copies * pattern.packs
                for cell in range(
                    first_rank // strides[length], (end_rank - 1) // strides[length] + 1
                ):
                    yield length, cell, first_rank, end_rank, copies, sequence_id, offset
                next_rank[length] = end_rank
                offset += copies * length
            sequence_id += pattern.packs


def _rank_pieces_by_length(rows: DataFrame, bucket_count: int) -> DataFrame:
    """Rank the pieces of each length from 0, using buckets to avoid skew on common lengths.

    Copies of a hot key's piece are salted by row id, which is nondeterministic. Their buckets are
    adjacent, however, so as a group they always receive the same ranks.
    """
    piece_hash = F.xxhash64("identity", "start")
    is_hot_key = F.col("parts").isNotNull()
    salt = F.pmod(F.xxhash64("row"), "parts")
    bucket_cols = {
        "crowd": F.when(is_hot_key, piece_hash).otherwise(0),
        "bucket": F.when(is_hot_key, salt).otherwise(F.pmod(piece_hash, "buckets")),
    }
    rows = rows.withColumns(bucket_cols)
    keys = ["length", *bucket_cols]
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(*bucket_cols)
    ) - F.col("count")
    offsets_df = rows.groupBy(*keys).count().withColumn("before", bucket_offset)
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*keys).orderBy("identity", "start", "row")
    )
    rows = rows.join(materialize(repartition_for_write(offsets_df, bucket_count)), keys)
    return rows.withColumn("rank", F.col("before") + rank_in_bucket - 1)
