"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's result below the
checkpoint folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipekit.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from pipekit.session import read_table, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a toxicity score below 0.5. Null and empty texts are clean."""
    model = toxicity.train_toxicity(docs, read_table(spark, tables, "labels"))
    return toxicity.filter_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_copies(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token files of the documents, described document by document."""
    return token_files.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    path = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
