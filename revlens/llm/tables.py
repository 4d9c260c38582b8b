"""Intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.workspace import delete_made, run_folder

#: Most rows of a lookup table that are sent to every executor.
BROADCAST_ROWS = 100_000
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that ``saved`` has written for the step of ``without_leftovers`` at hand.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in the shared workspace and read back.

    Steps that use the result again read the file, also after an executor was lost. What was
    shuffled for it is deleted once it is written, so a long job needs disk for one step at a time.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, job)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    if (made := _made.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def without_leftovers(step: Callable[[], DataFrame]) -> DataFrame:
    """What ``step`` returns, after deleting the tables it saved on the way that its result doesn't read.

    Jobs of several steps thus need disk for one step at a time. No other result of ``step``
    may be used afterwards.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        result = step()
    finally:
        _made.reset(token)
    read = {file.rsplit("/", 1)[0].rsplit("/revlens/", 1)[-1] for file in result.inputFiles()}
    for path in made:
        if path.rsplit("/revlens/", 1)[-1] not in read:
            delete_made(result.sparkSession, path)
    return result


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows, else as it is."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def hashed_share(key: Column, seed: int) -> Column:
    """A number in (0, 1), uniform over keys and the same in every run."""
    top = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12)
    return (top + F.lit(0.5)) / F.lit(float(1 << 52))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Each document's columns as ``row``, with a ``row_key`` of its own, also if ids repeat or are null.

    The keys are written with the rows, as they could differ if they were made again.
    """
    return saved(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")), "keyed-rows")


def without_rows_of(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``with_row_keys`` whose ``row_key`` is not in ``dropped``, with their own columns.

    The keys are written first. If they are few, no document is shuffled.
    """
    keys = small_side(saved(dropped.select("row_key"), "dropped-keys"))
    return keyed.join(keys, "row_key", "left_anti").select("row.*")
