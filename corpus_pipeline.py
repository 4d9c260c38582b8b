"""From raw documents to token files for training, in five stages.

Each stage takes the documents that the stage before it kept. ``run`` writes them between
stages, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import language, mixing, near_duplicates, phrase_index, token_output
from revlens.llm.tables import documents, saved, without_leftovers


#: Pieces of text that a worker remembers within a token task; other stages need the memory, too.
REMEMBERED = 100_000
#: Bytes of text that pass between Spark and a Python worker at a time; both sides hold a batch or two.
BATCH_BYTES = 2 << 20
#: Rows that Spark decodes from a Parquet file at a time; whole texts make them large.
BATCH_ROWS = 512
#: Bytes of a written row group; a task holds one that it reads and one that it writes.
ROW_GROUP_BYTES = 8 << 20


def _in_small_batches(spark: SparkSession) -> None:
    """Bound the texts that tasks of this session hold, as a stage's result is computed after the stage returns."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(BATCH_ROWS))
    spark.conf.set("parquet.block.size", str(ROW_GROUP_BYTES))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in a language that no label names; fill in missing labels."""
    _in_small_batches(spark)
    return language.in_known_language(docs, language.learn_prototypes(docs))


def one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (5-word shingles, 80 % in common)."""
    _in_small_batches(spark)
    return without_leftovers(lambda: near_duplicates.first_of_each_class(docs))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    _in_small_batches(spark)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return without_leftovers(lambda: phrase_index.without_contaminated(docs, benchmark))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw the sources in their target shares; a document taken twice is there twice."""
    _in_small_batches(spark)
    return without_leftovers(lambda: mixing.mixed_documents(docs))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token ids and list what the files hold."""
    _in_small_batches(spark)
    blocks = token_output.write_token_blocks(docs, token_output.word_tokenizer(), spaced=True, remembered=REMEMBERED, forget=True)
    return token_output.read_token_blocks(blocks)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_text),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
