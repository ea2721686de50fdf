"""Shuffle small per-word records in batches to avoid the overhead of one Spark row per word.

A message is a single row holding all records from one block of documents for one shard, stored as compressed
columns. Each record has an owner key that identifies its source document.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from carbonpanel.llm.blocks import combine_hashes, run_starts
from carbonpanel.workspace import shuffle_partitions

RECORDS_PER_SHARD = 1_500_000
# Target number of records to deserialize at a time when a task does not need its whole shard in memory.
RECORDS_PER_BATCH = 500_000
# Maximum number of messages per block. A higher fan-out would leave too few records in each message.
FAN_OUT = 2_048
# The fixed overhead of serializing a message is roughly the cost of this many records.
MIN_RECORDS_PER_MESSAGE = 200


def count_shards(
    spark: SparkSession, n_records: int, shard_records: int | None = None
) -> int:
    """Return a shard count large enough for each shard to fit in task memory.

    For parallelism, the count is raised up to the session's shuffle partition count, as long as the messages in an
    all-to-all exchange stay large enough to amortize their serialization overhead.
    """
    parallelism = min(
        shuffle_partitions(spark), math.isqrt(n_records // MIN_RECORDS_PER_MESSAGE)
    )
    return max(1, parallelism, -(-n_records // (shard_records or RECORDS_PER_SHARD)))


def partition_by_shard(messages: DataFrame, n_shards: int) -> DataFrame:
    """Repartition messages into one partition per shard."""
    return messages.repartitionById(n_shards, "shard")


@dataclass(frozen=True)
class MessageFormat:
    """Serialization format defined by the names and NumPy dtypes of a record's fields, excluding the owner key."""

    fields: Mapping[str, type]

    @property
    def schema(self) -> str:
        return ", ".join(
            ["shard int", "n_records long", *(f"{name} binary" for name in self._types)]
        )

    @property
    def _types(self) -> dict[str, type]:
        return {"owner_steps": np.int64, "owner_runs": np.uint32, **self.fields}

    def pack(
        self, shards: np.ndarray, owner_keys: np.ndarray, *fields: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize records into one message per distinct shard."""
        order = np.argsort(
            shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
        )
        shards, owner_keys, fields = (
            shards[order],
            owner_keys[order],
            [field[order] for field in fields],
        )
        offsets = np.append(run_starts(shards), len(shards))
        compressor = zstandard.ZstdCompressor(level=1)
        columns = {name: [] for name in self._types}
        for start, end in pairwise(offsets.tolist()):
            run_offsets = run_starts(owner_keys[start:end])
            deltas = np.diff(owner_keys[start + run_offsets], prepend=0)
            run_lengths = np.diff(run_offsets, append=end - start)
            for (name, dtype), values in zip(
                self._types.items(),
                [deltas, run_lengths, *(f[start:end] for f in fields)],
            ):
                # Byte-shuffle for better compression: bytes of equal significance tend to be similar.
                byte_planes = (
                    values.astype(dtype, copy=False)
                    .view(np.uint8)
                    .reshape(len(values), -1)
                    .T
                )
                columns[name].append(compressor.compress(byte_planes.tobytes()))
        payloads = {
            name: pa.array(values, pa.binary()) for name, values in columns.items()
        }
        return pa.record_batch(
            {
                "shard": shards[offsets[:-1]].astype(np.int32),
                "n_records": np.diff(offsets),
                **payloads,
            }
        )

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
        """Deserialize messages into an array of owner keys followed by one array per field."""
        decompressor = zstandard.ZstdDecompressor()
        chunks = {name: [np.empty(0, dtype)] for name, dtype in self._types.items()}
        for batch in batches:
            for name, dtype in self._types.items():
                for payload in batch[name].to_pylist():
                    byte_planes = np.frombuffer(
                        decompressor.decompress(payload), np.uint8
                    ).reshape(dtype().itemsize, -1)
                    values = byte_planes.T.ravel().view(dtype)
                    chunks[name].append(
                        values.cumsum() if name == "owner_steps" else values
                    )
        owner_keys, run_lengths, *fields = (
            np.concatenate(chunks.pop(name)) for name in self._types
        )
        return [np.repeat(owner_keys, run_lengths), *fields]

    def stream(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        """Apply :meth:`unpack` in chunks so that the shard does not have to fit in memory."""
        for batch in batches:
            chunk_ids = np.cumsum(batch["n_records"].to_numpy()) // RECORDS_PER_BATCH
            for start, end in pairwise([*run_starts(chunk_ids), len(batch)]):
                yield self.unpack([batch.slice(start, end - start)])


@dataclass(frozen=True)
class ShardRouter:
    """Hash-partitions records across any number of shards, co-locating records with the same key.

    With more than ``FAN_OUT`` shards, routing takes multiple hops: a message holds the records for a range of shards
    and is sent to one shard in that range, which forwards them in messages for narrower ranges. A record's route
    depends only on its key and the sender's partition ID, so it is deterministic across task retries.
    """

    records: MessageFormat
    n_shards: int

    @property
    def schema(self) -> str:
        return self._addressed.schema

    def send(
        self, keys: np.ndarray, owner_keys: np.ndarray, *fields: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize records into messages routed by their 64-bit keys. Call from within a Spark task."""
        return self._hop(
            self._widths[0],
            owner_keys,
            _hash_keys(keys) % np.uint32(self.n_shards),
            *fields,
        )

    def relay(self, messages: DataFrame) -> DataFrame:
        """Forward messages through intermediate hops until each is addressed to its destination shard."""
        for width in self._widths[1:]:
            messages = partition_by_shard(messages, self.n_shards).mapInArrow(
                partial(self._pass_on, width), self.schema
            )
        return messages

    def receive(self, messages: DataFrame) -> DataFrame:
        """Shuffle messages to their destination shards, with one partition per shard."""
        return partition_by_shard(self.relay(messages), self.n_shards)

    @property
    def _addressed(self) -> MessageFormat:
        return MessageFormat({"destination": np.uint32, **self.records.fields})

    @property
    def _widths(self) -> list[int]:
        widths = [1]
        while widths[0] * FAN_OUT < self.n_shards:
            widths.insert(0, widths[0] * FAN_OUT)
        return widths

    def _hop(
        self,
        width: int,
        owner_keys: np.ndarray,
        destinations: np.ndarray,
        *fields: np.ndarray,
    ) -> pa.RecordBatch:
        shards = destinations
        if width > 1:
            range_starts = destinations - destinations % np.uint32(width)
            relay_hashes = _hash_keys(
                range_starts.astype(np.int64) << 32 | TaskContext.get().partitionId()
            )
            shards = range_starts + relay_hashes % np.minimum(
                self.n_shards - range_starts, width
            )
        return self._addressed.pack(shards, owner_keys, destinations, *fields)

    def _pass_on(
        self, width: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            self._hop(width, *records) for records in self._addressed.stream(batches)
        )


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    keys = keys.view(np.uint64)
    return (combine_hashes(combine_hashes(keys, keys), keys) >> np.uint64(32)).astype(
        np.uint32
    )
