"""Document lengths in flat token files that have no index.

The files hold nothing but token ids, with an end id behind each document. Blocks of a file
are searched on their own, in any order; what a document has in earlier blocks is then added
by running sums over the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.tables import saved


def token_files(spark: SparkSession, path: str) -> DataFrame:
    """Flat token files as blocks, one per file; files should stay below 1 GB, as shards do."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.col("path").alias("file"), F.lit(0).alias("block"), F.col("content").alias("ids"))


def document_lengths(blocks: DataFrame, end_id: int, width: int = 2) -> DataFrame:
    """One row per document: ``file``, ``doc`` (from 0), ``start`` (ids before it in the file), ``n_tokens``, ``closed``.

    ``blocks`` has ``file``, ``block`` (in order, gaps allowed) and ``ids``, little-endian
    unsigned integers of ``width`` bytes; a block begins and ends between ids, but anywhere in
    a document. ``n_tokens`` counts the end id. Ids behind the last end id are a document that
    isn't ``closed``. Null and empty blocks hold nothing; a file without ids has no documents.
    """
    kinds = dict(blocks.dtypes)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer() or b"", dtype=f"<u{width}") for x in batch.column(2)]
            ends = pa.array([np.flatnonzero(x == end_id) for x in ids], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([len(x) for x in ids], pa.int64()), ends], ["file", "block", "n_ids", "ends"])

    found = blocks.select("file", "block", "ids").mapInArrow(searched, f"file {kinds['file']}, block {kinds['block']}, n_ids long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    # Only each block's counts pass through the running sums; the ends are joined back.
    found = saved(found, "token-ends")
    counts = found.select("file", "block", "n_ids", F.size("ends").alias("n_ends"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    stitched = (
        counts.withColumn("offset", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
        .withColumn("first_doc", F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)))
        .withColumn("last_end", F.col("offset") + F.col("last") + 1)
        .withColumn("begin", F.coalesce(F.max("last_end").over(earlier), F.lit(0)))
        .withColumn("is_last", F.max("block").over(whole) == F.col("block"))
        .join(found.select("file", "block", "ends"), ["file", "block"])
    )
    # The end of the file closes what is left behind the last end id.
    after = F.transform("ends", lambda e: F.col("offset") + e + 1)
    size = F.col("offset") + F.col("n_ids")
    left = F.col("is_last") & (size > F.coalesce("last_end", "begin"))
    stops = F.concat(after, F.when(left, F.array(size)).otherwise(F.array().cast("array<long>")))
    docs = stitched.select("file", "first_doc", F.size("ends").alias("n_closed"), "begin", stops.alias("stops")).select(
        "file", "first_doc", "n_closed", F.posexplode(F.zip_with("stops", F.concat(F.array("begin"), F.slice("stops", F.lit(1), F.greatest(F.size("stops") - 1, F.lit(0)))), lambda stop, start: F.struct(start.alias("start"), stop.alias("stop")))).alias("nth", "at")
    )
    return docs.where(F.col("at.stop").isNotNull()).select(
        "file", (F.col("first_doc") + F.col("nth")).alias("doc"), F.col("at.start").alias("start"),
        (F.col("at.stop") - F.col("at.start")).alias("n_tokens"), (F.col("nth") < F.col("n_closed")).alias("closed"),
    )
