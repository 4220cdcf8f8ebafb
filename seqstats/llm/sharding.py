"""Deal a document table into shards in random order by a two-pass external shuffle.

First every row is scattered by seeded hashes of its id to a shard and, within
it, to a bucket small enough for memory.  Then each bucket is shuffled in memory
(Fisher-Yates) and written; the buckets of a shard follow one another.

The shard depends only on the id and the number of shards: each shard draws a
hash with the id and the highest wins.  One more shard therefore takes rows
only to itself and moves none between the others.

Rows: every row is kept, repeated ones too; those with equal ids share a shard.
A NULL text has no bytes.  All columns of the input are stored, in one column
``row``, so none can clash with the added ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seqstats.llm.batches import ship, small

ship(__name__)

#: Text bytes of one bucket, which a task holds in memory.
BUCKET_BYTES = 32 << 20
#: Counted for each row beside its text.
ROW_BYTES = 8


def shard_of(doc_id: str, shards: int, seed: int = 0) -> Column:
    draws = [F.struct(F.xxhash64(F.lit(seed), F.col(doc_id), F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def text_size(text: str) -> Column:
    """UTF-8 bytes of the text and a fixed number for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def write_shards(docs: DataFrame, path: str, shards: int, doc_id: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Write the shards to the new folder ``path`` and return what was written: (row, shard, slot).

    ``slot`` is the place in the shard, from 0 without gaps.
    """
    total = docs.agg(F.sum(text_size(text))).first()[0] or 0
    buckets = -(-total // (shards * BUCKET_BYTES)) or 1
    scattered = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        shard_of(doc_id, shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), F.col(doc_id), F.col(text)), F.lit(buckets)).cast("int").alias("bucket"),
    )

    def shuffled(key: tuple, rows: pa.Table) -> pa.Table:
        # From a fixed order, so that a repeated task gives the same shuffle.
        ids = pc.struct_field(rows["row"], doc_id)
        order = np.array(pc.sort_indices(ids))
        np.random.default_rng([seed, *(k.as_py() for k in key)]).shuffle(order)
        return rows.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order)), pa.int64()))

    schema = StructType([*scattered.schema.fields, StructField("place", LongType())])
    scattered.groupBy("shard", "bucket").applyInArrow(shuffled, schema).write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(schema).parquet(path)
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("shard", "bucket", before.alias("start"))
    return written.join(small(starts, shards * buckets), ["shard", "bucket"]).select("row", "shard", (F.col("start") + F.col("place")).alias("slot"))
