"""Packs hundreds of small records into each binary value for storage and shuffling.

A corpus has millions of lines with dozens of keys each. Spark's per-row overhead far exceeds
NumPy's per-record cost, so one row per record would cost more than the processing itself.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rotorline.llm.arrays import to_binary_array, to_byte_buffers, lengths_to_offsets

PACKED_BUCKET_SCHEMA = "bucket int, parcel binary"

_BYTES_PER_ROW = 4096
_BATCH_BYTES = 4 << 20
_RECORDS_PER_BATCH = 8192
_RECORDS_PER_BUCKET = 16_384


@dataclass(frozen=True)
class PackedRecords:
    """NumPy records of dtype ``kind``, stored in one DataFrame column by ``pack_records``."""

    table: DataFrame
    column: str
    kind: np.dtype

    def buckets(self) -> int:
        """Return a bucket count that keeps buckets small and uses every core."""
        total_bytes = self.table.agg(F.sum(F.octet_length(self.column))).first()[0] or 0
        parallelism = self.table.sparkSession.sparkContext.defaultParallelism
        return max(
            parallelism, total_bytes // self.kind.itemsize // _RECORDS_PER_BUCKET
        )

    def rows(self) -> DataFrame:
        """Unpack into one row per record and one column per field."""
        schema = from_arrow_schema(_to_record_batch(np.empty(0, self.kind)).schema)
        return self.table.select(self.column).mapInArrow(
            partial(_unpack_to_batches, self.kind), schema
        )

    def parcels(
        self,
        address: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
        buckets: int,
    ) -> DataFrame:
        """Hash-partition the records into (``bucket``, ``parcel``) rows for ``apply_per_bucket``.

        ``address`` maps a batch of records to 64-bit partition keys and the records to shuffle
        under them. Equal keys go to the same bucket.
        """
        pack = partial(_partition_batches, self.kind, address, buckets)
        return self.table.select(self.column).mapInArrow(pack, PACKED_BUCKET_SCHEMA)


def apply_per_bucket(
    func: Callable[..., pa.RecordBatch | pa.Table], schema: str, *dfs: DataFrame
) -> DataFrame:
    """Cogroup packed DataFrames by bucket, calling ``func`` with the bucket's bytes from each."""

    def process_bucket(group: pa.Table) -> pa.Table:
        side = group["side"].to_numpy()
        payloads = group["parcel"].combine_chunks()
        parts = (
            [payloads.filter(side == i) for i in range(num_inputs)]
            if num_inputs > 1
            else [payloads]
        )
        return pa.table(func(*(to_byte_buffers(part)[0] for part in parts)))

    num_inputs = len(dfs)
    tagged = (df.withColumn("side", F.lit(i)) for i, df in enumerate(dfs))
    return (
        reduce(DataFrame.union, tagged)
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def pack_by_key(keys: np.ndarray, records: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack a per-bucket function's output into ``PACKED_BUCKET_SCHEMA`` rows for the next shuffle.

    Packing in a separate step would require a second Python worker per task.
    """
    return _pack_by_bucket(_hash_to_buckets(keys, buckets), records)


def partition_by_field(
    name: str,
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Return a partitioner that keys records by the given field and leaves them unchanged."""
    return lambda records: (records[name], records)


def build_structured_array(kind: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array of values per field."""
    records = np.empty(len(fields[0]), kind)
    for name, values in zip(kind.names, fields, strict=True):
        records[name] = values
    return records


def pack_records(**columns: np.ndarray) -> pa.RecordBatch:
    """Pack record arrays of any lengths into binary columns, at a few kilobytes per row."""
    num_rows = -(-sum(records.nbytes for records in columns.values()) // _BYTES_PER_ROW)
    offsets = (
        np.arange(num_rows + 1) * len(records) // max(num_rows, 1)
        for records in columns.values()
    )
    return pa.record_batch(
        list(map(_records_to_binary, columns.values(), offsets)), names=list(columns)
    )


def coalesce_batches(
    batches: Iterable[tuple[np.ndarray, ...]], target_bytes: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate corresponding arrays of consecutive batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += sum(values.nbytes for values in batch)
        if buffered_bytes >= target_bytes:
            yield list(map(_concat_records, zip(*buffer)))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(map(_concat_records, zip(*buffer)))


def _concat_records(arrays: tuple[np.ndarray, ...]) -> np.ndarray:
    # Concatenate as raw bytes, since NumPy would copy structured records field by field.
    return np.concatenate([values.view(np.uint8) for values in arrays]).view(
        arrays[0].dtype
    )


def _records_to_binary(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(records.view(np.uint8), offsets * records.itemsize).cast(
        pa.binary()
    )


def _unpack_records(
    kind: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        records = to_byte_buffers(batch[0])[0].view(kind)
        for start in range(0, len(records), _RECORDS_PER_BATCH):
            yield records[start : start + _RECORDS_PER_BATCH]


def _to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: records[name].copy() for name in records.dtype.names})


def _unpack_to_batches(
    kind: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_to_record_batch, _unpack_records(kind, batches))


def _partition_batches(
    kind: np.dtype, address: Callable, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def assign_buckets(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = address(records)
        return _hash_to_buckets(keys, buckets), values

    for bucket_ids, values in coalesce_batches(
        map(assign_buckets, _unpack_records(kind, batches)), _BATCH_BYTES
    ):
        yield _pack_by_bucket(bucket_ids, values)


def _hash_to_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
    return (hashes * buckets >> 32).astype(np.min_scalar_type(buckets))


def _pack_by_bucket(bucket_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    sizes = np.bincount(bucket_ids)
    non_empty = np.flatnonzero(sizes)
    payloads = _records_to_binary(
        records.take(np.argsort(bucket_ids, kind="stable")),
        lengths_to_offsets(sizes[non_empty]),
    )
    return pa.record_batch({"bucket": non_empty.astype(np.int32), "parcel": payloads})
