"""Find exactly which keys occur more than once in a corpus, without shuffling one row per key.

Most shingles in a corpus are unique, and one row per shingle would be several times the corpus size. Postings
are therefore shuffled as packed fixed-width arrays, one row per key bucket, and each bucket returns only those
with a duplicate key. One exchange partitions into at most `FAN_OUT` buckets and larger corpora use additional
exchanges, so the arrays stay long and the bytes per posting per exchange are constant at any scale.

A key that occurs twice within a chunk is already known to be shared. Only one representative posting is routed
to the key's bucket and the rest are spread across arbitrary buckets, so hot keys do not cause skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.llm.words import VALID_TEXT, chunk_slices, find_runs, salted_hash

# Number of postings sorted per task. Each posting needs about 100 bytes of memory.
BUCKET_SETTING = "spark.servery.bucketPostings"
FAN_OUT = 1024

_DEFAULT_BUCKET_POSTINGS = 2**20
_PACKET_SCHEMA = "bucket bigint, keys binary, payloads binary"

# Maps a chunk of texts to each posting's text index, 64-bit key and value (negated if the key is known to be shared).
type Post = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_shared_postings(
    texts: DataFrame, post: Post, estimated_postings: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return (`owner`, `key`, `value`) for each posting with a duplicate key, given rows of `owner` and `text`.

    `owner` is a bigint, and values are positive. `estimated_postings` is used to size the tasks.
    """
    conf = texts.sparkSession.conf
    required_tasks = estimated_postings // int(
        conf.get(BUCKET_SETTING, str(_DEFAULT_BUCKET_POSTINGS))
    )
    num_tasks = max(required_tasks, int(conf.get("spark.sql.shuffle.partitions")))
    num_exchanges = next(depth for depth in count(1) if fan_out**depth >= num_tasks)
    fan = math.ceil(num_tasks ** (1 / num_exchanges))

    # Sort so that a retried task sees the same chunks and picks the same representatives.
    sorted_df = texts.selectExpr("owner", f"{VALID_TEXT} AS text").sortWithinPartitions(
        "owner"
    )
    packets = sorted_df.mapInArrow(
        partial(_partition_postings, post, fan), _PACKET_SCHEMA
    )
    for depth in range(1, num_exchanges):
        tasks_per_bucket = fan ** (num_exchanges - depth)
        content_hash = F.xxhash64("keys", "payloads")
        partition_id = (
            F.col("bucket") * tasks_per_bucket
            + F.pmod(content_hash, F.lit(tasks_per_bucket))
        ).cast("int")
        sorted_df = packets.repartitionById(
            fan**num_exchanges, partition_id
        ).sortWithinPartitions(content_hash)
        packets = sorted_df.mapInArrow(
            partial(_repartition_postings, depth, fan), _PACKET_SCHEMA
        )
    by_bucket = packets.repartitionById(fan**num_exchanges, F.col("bucket").cast("int"))
    return by_bucket.mapInArrow(
        _filter_shared_postings, "owner bigint, key bigint, value bigint"
    )


def _partition_postings(
    post: Post, fan: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            text_idx, keys, values = post(batch["text"][chunk])
            yield _pack_postings(
                keys,
                np.column_stack([batch["owner"][chunk].to_numpy()[text_idx], values]),
                0,
                0,
                fan,
            )


def _repartition_postings(
    depth: int, fan: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split one partition of a bucket into sub-buckets."""
    for batch in batches:
        for chunk in chunk_slices(batch["keys"]):
            yield _pack_postings(
                *_unpack_postings([batch[chunk]]),
                batch["bucket"][0].as_py(),
                depth,
                fan,
            )


def _pack_postings(
    keys: np.ndarray, payloads: np.ndarray, parent_bucket: int, depth: int, fan: int
) -> pa.RecordBatch:
    """Pack postings by sub-bucket of `parent_bucket`, flagging those whose key is duplicated within this chunk."""
    order = np.argsort(keys)
    run_starts, key_counts = find_runs(keys[order])
    duplicates = order[np.repeat(key_counts > 1, key_counts)]
    payloads[duplicates, 1] = -np.abs(payloads[duplicates, 1])

    partition_keys = np.arange(len(keys), dtype=np.uint64) + keys.sum()
    representatives = np.minimum.reduceat(order, run_starts)
    partition_keys[representatives] = keys[representatives]
    buckets = (salted_hash(partition_keys, depth) % fan).astype(np.uint16)
    order = np.argsort(buckets, kind="stable")
    run_starts, _ = find_runs(buckets[order])
    indices_by_bucket = np.split(order, run_starts)[1:]
    return pa.RecordBatch.from_pydict(
        {
            "bucket": parent_bucket * fan + buckets[order[run_starts]].astype(np.int64),
            "keys": pa.array(
                [keys[indices].tobytes() for indices in indices_by_bucket], pa.binary()
            ),
            "payloads": pa.array(
                [
                    payloads.take(indices, axis=0).tobytes()
                    for indices in indices_by_bucket
                ],
                pa.binary(),
            ),
        }
    )


def _unpack_postings(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    keys, payloads = bytearray(), bytearray()
    for batch in batches:
        keys += b"".join(batch["keys"].to_pylist())
        payloads += b"".join(batch["payloads"].to_pylist())
    return np.frombuffer(keys, np.uint64), np.frombuffer(payloads, np.int64).reshape(
        -1, 2
    )


def _filter_shared_postings(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keys, payloads = _unpack_postings(batches)
    order = np.argsort(keys)
    _, key_counts = find_runs(keys[order])
    is_shared = payloads[:, 1] < 0
    is_shared[order[np.repeat(key_counts > 1, key_counts)]] = True
    owners, values = payloads[is_shared].T
    yield pa.RecordBatch.from_pydict(
        {
            "owner": owners,
            "key": keys[is_shared].view(np.int64),
            "value": np.abs(values),
        }
    )
