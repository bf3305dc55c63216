"""Pack document pieces into as few training sequences as possible without splitting them further.

Pieces are hash-partitioned into shards of bounded size, and each shard is packed by bin completion.
All shards have the same length distribution, so sharding adds about one sequence per few thousand.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from isoclime.llm.bin_completion import complete_bins

SHARD_PIECES = 16_384
# Search budget per piece, since bin packing is NP-hard. Reaching the limit never drops a piece.
STEPS_PER_PIECE = 50
_LEAST_STEPS = 100_000
_SEQUENCE_BITS = 32


def estimate_shard_count(documents: DataFrame, capacity: int) -> int:
    """Estimate the shards needed at `SHARD_PIECES` each, using bytes as an upper bound on tokens to skip tokenising."""
    num_rows, total_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return (num_rows + (total_bytes or 0) // capacity) // SHARD_PIECES + 1


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    shards: int,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Add `sequence_id` and `offset` to each row from `tokenize_into_pieces`, using a single shuffle.

    The pieces of a sequence are contiguous from offset 0 and total at most `capacity` tokens.
    Sequence ids are unique but not consecutive. Pieces of equal length are assigned in `ticket`
    order, so the result is independent of input partitioning unless there are duplicate rows.
    Empty input produces an empty result.
    """
    pieces = pieces.drop("shard", "sequence_id", "offset")
    schema = (
        StructType(list(pieces.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.drop_columns("shard").sort_by(
            [("ticket", "descending"), ("piece", "descending")]
        )
        lengths = shard["length"].to_pylist()
        rows_by_length = defaultdict(list)
        for row, length in enumerate(lengths):
            rows_by_length[length].append(row)

        sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
        max_steps = max(steps_per_piece * len(lengths), _LEAST_STEPS)
        for sequence_id, piece_lengths in enumerate(
            complete_bins(lengths, capacity, max_steps),
            key[0].as_py() << _SEQUENCE_BITS,
        ):
            offset = 0
            for length in piece_lengths:
                row = rows_by_length[length].pop()
                sequence_ids[row], offsets[row] = sequence_id, offset
                offset += length
        return shard.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("ticket", "piece"), F.lit(shards)).cast("int")
    )
    return (
        sharded.repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .drop("ticket")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return (sequence_id, ids, doc_ids, offsets) with each sequence's token ids and piece start offsets."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
