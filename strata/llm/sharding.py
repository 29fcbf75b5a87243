"""Global shuffle of a corpus into equally long shards, as a two-pass external shuffle.

Pass one deals every record into a bucket by a seeded hash; buckets are sized
to fit a task's memory. Pass two puts each bucket into a random order
(Fisher-Yates) and writes it. The shuffled buckets, one after the other, are one
random order of the whole corpus, which is cut into shards whose row counts
differ by at most one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shuffle_into_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    key: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = 64 << 20,
    seed: int = 17,
) -> DataFrame:
    """Write ``docs`` to ``path`` in a seeded random order, partitioned by ``shard``; return the stored table.

    Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (the row's place in its shard, gapless from
    0), replacing input columns of these names. The same rows and seed give the same shards
    whatever the partitioning. Rows equal in key and text share a bucket, in either order; a NULL
    key or text is hashed like any value. An empty input gives an empty table.
    """
    docs = docs.drop("shard", "slot", "_bucket", "_mix")
    spark = docs.sparkSession
    total_bytes = docs.agg(F.sum(F.octet_length(text) + F.lit(16))).first()[0] or 0
    buckets = max(1, -(-total_bytes // bucket_bytes))
    mix = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    dealt = docs.withColumn("_mix", mix).withColumn("_bucket", F.pmod("_mix", F.lit(buckets)).cast("int"))
    counts = np.zeros(buckets, np.int64)
    for row in dealt.groupBy("_bucket").count().toLocalIterator():
        counts[row["_bucket"]] = row["count"]
    place = _placer(counts, shards, seed)
    schema = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    (
        dealt.repartitionById(buckets, "_bucket")
        .sortWithinPartitions("_bucket", "_mix", key, text)
        .mapInArrow(place, schema)
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
    return spark.read.schema(schema).parquet(path)


def _placer(counts: np.ndarray, shards: int, seed: int):
    """A function that gives each row of a partition sorted by bucket its shard and slot."""
    first = np.concatenate([[0], np.cumsum(counts)])
    total = int(first[-1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, order = -1, 0, None
        for batch in batches:
            bucket = batch.column("_bucket").to_numpy()
            position = np.empty(len(bucket), np.int64)
            edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
            for start, end in zip(edges[:-1], edges[1:]):
                if start == end:
                    continue
                if bucket[start] != current:
                    current, done = int(bucket[start]), 0
                    order = np.arange(first[current], first[current + 1])
                    np.random.default_rng([seed, current]).shuffle(order)  # Fisher-Yates
                position[start:end] = order[done : done + end - start]
                done += end - start
            shard = position * shards // max(total, 1)
            slot = position - -(-shard * total // shards)
            kept = [n for n in batch.schema.names if n not in ("_bucket", "_mix")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(shard.astype(np.int32)), pa.array(slot)],
                names=[*kept, "shard", "slot"],
            )

    return place
