"""Find the first document containing each key at scale, by shuffling records as packed arrays."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wingtally.llm.words import release_memory, run_starts, mix64

type Records = dict[str, np.ndarray]
type Fields = dict[str, str]

_RECORDS_PER_BUCKET = 500_000

# A shuffle has one block per map/reduce task pair, so limit the task count by processing several buckets per task.
_BUCKETS_PER_TASK = 8

# Records are buffered until they fill packs of roughly this size, or until the buffer limit is reached.
_RECORDS_PER_PACK = 500
_MAX_BUFFERED_RECORDS = 2_000_000

_PACK_SCHEMA = "bucket int, pack binary"


def take_records(records: Records, indexer: np.ndarray) -> Records:
    return {name: values[indexer] for name, values in records.items()}


def hash_positions(doc_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return mix64(mix64(doc_ids.view(np.uint64)) + positions.astype(np.uint64))


def _filter_shared_keys(records: Records) -> Records:
    """Keep records whose key is in multiple documents, adding its first occurrence and a hash of all occurrences."""
    order = np.argsort(records["key"])
    is_start = run_starts(records["key"][order])
    records = take_records(records, order[~(is_start & np.append(is_start[1:], True))])
    doc_ids = records["doc_id"]
    pos = records["at"]
    is_start = run_starts(records["key"])
    starts = np.flatnonzero(is_start)
    group = np.cumsum(is_start) - 1
    source_ids = np.minimum.reduceat(doc_ids, starts)[group]
    source_pos = np.minimum.reduceat(
        np.where(doc_ids == source_ids, pos, np.iinfo(pos.dtype).max), starts
    )[group]
    occurrence_hash = np.add.reduceat(
        hash_positions(doc_ids, pos - source_pos), starts
    )[group]
    annotated = records | {
        "source_doc_id": source_ids,
        "source_at": source_pos,
        "company": occurrence_hash,
    }
    return take_records(
        annotated, source_ids < np.maximum.reduceat(doc_ids, starts)[group]
    )


@dataclass(frozen=True)
class Buckets:
    """A hash partitioning of records into ``count`` buckets, distributed across ``tasks`` Spark tasks."""

    count: int
    tasks: int

    @classmethod
    def holding(cls, spark: SparkSession, n_records: int) -> "Buckets":
        min_buckets = math.ceil(n_records / _RECORDS_PER_BUCKET)
        tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            math.ceil(min_buckets / _BUCKETS_PER_TASK),
        )
        return cls(tasks * max(math.ceil(min_buckets / tasks), 1), tasks)

    def first_holders(
        self,
        df: DataFrame,
        extract_records: Callable,
        fields: Fields,
        finalize: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply ``finalize`` to the records with shared keys, passing all of a document's records in one call.

        ``extract_records`` converts batches of ``df`` into records with a 64-bit hash ``key`` and ``fields``,
        which must include ``doc_id`` and the position ``at``. Each record is annotated with the first document
        containing its key (``source_doc_id``) and the key's first position there (``source_at``). Keys that
        always co-occur at the same relative offset get the same ``company`` hash.
        """
        input_fields = fields | {"key": "<u8"}
        output_fields = fields | {
            "source_doc_id": "<i8",
            "source_at": "<i4",
            "company": "<u4",
        }

        def pack_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in self._gathered(extract_records(batches), input_fields):
                yield self._packed(records, input_fields, records["key"])

        def pack_shared_by_doc(buckets: Iterator[Records]) -> Iterator[pa.RecordBatch]:
            for shared in self._gathered(
                map(_filter_shared_keys, buckets), output_fields
            ):
                yield self._packed(
                    shared, output_fields, mix64(shared["doc_id"].view(np.uint64))
                )

        annotated = self._each(
            df.mapInArrow(pack_by_key, _PACK_SCHEMA),
            input_fields,
            pack_shared_by_doc,
            _PACK_SCHEMA,
        )
        return self._each(annotated, output_fields, partial(map, finalize), schema)

    def _gathered(
        self, batches: Iterator[Records], fields: Fields
    ) -> Iterator[Records]:
        """Coalesce consecutive batches, since each would otherwise send a tiny pack to every bucket."""
        buffer, n_buffered = [], 0

        def drain_buffer() -> Records:
            return {
                name: np.concatenate([batch.pop(name) for batch in buffer])
                for name in fields
            }

        for records in batches:
            buffer.append(
                {
                    name: records[name].astype(dtype, copy=False)
                    for name, dtype in fields.items()
                }
            )
            n_buffered += len(records["doc_id"])
            if n_buffered >= min(self.count * _RECORDS_PER_PACK, _MAX_BUFFERED_RECORDS):
                yield drain_buffer()
                buffer, n_buffered = [], 0
        if n_buffered:
            yield drain_buffer()

    def _packed(
        self, records: Records, fields: Fields, hashes: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize records to one row per bucket, using byte stream split encoding so small numbers compress well."""
        buckets = ((hashes >> 32) * self.count >> 32).astype(
            np.min_scalar_type(self.count)
        )
        order = np.argsort(buckets, kind="stable")
        columns = (
            records[name][order].astype(dtype, copy=False)
            for name, dtype in fields.items()
        )
        table = np.hstack(
            [column.view(np.uint8).reshape(-1, column.itemsize) for column in columns]
        )
        starts = np.flatnonzero(run_starts(buckets[order]))
        packs = [
            table[start:end].tobytes("F")
            for start, end in pairwise([*starts.tolist(), len(order)])
        ]
        return pa.record_batch(
            {
                "bucket": buckets[order[starts]].astype(np.int32),
                "pack": pa.array(packs, "binary"),
            }
        )

    def _each(
        self, packed: DataFrame, fields: Fields, process_buckets: Callable, schema: str
    ) -> DataFrame:
        record_dtype = np.dtype(list(fields.items()))

        def unpack(packs: list[pa.Buffer]) -> Records:
            planes = np.hstack(
                [
                    np.frombuffer(pack, np.uint8).reshape(record_dtype.itemsize, -1)
                    for pack in packs
                ]
            )
            return {
                name: np.stack(
                    list(planes[offset : offset + dtype.itemsize]), axis=1
                ).view(dtype)[:, 0]
                for name, (dtype, offset) in record_dtype.fields.items()
            }

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packs = defaultdict(list)
            for batch in batches:
                for bucket, pack in zip(
                    batch["bucket"].to_pylist(), batch["pack"], strict=True
                ):
                    packs[bucket].append(pack.as_buffer())
            yield from process_buckets(
                unpack(packs.pop(bucket)) for bucket in sorted(packs)
            )
            release_memory()

        return packed.repartitionById(
            self.tasks, col("bucket") % self.tasks
        ).mapInArrow(process_partition, schema)
