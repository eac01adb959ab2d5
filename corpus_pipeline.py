"""From raw documents to a training mix, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the one before it kept. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph.llm.decontamination import drop_contaminated
from contribgraph.llm.language_id import drop_without_language, train
from contribgraph.llm.line_dedup import drop_repeated_lines
from contribgraph.llm.mixing import mixed_blocks
from contribgraph.llm.near_duplicates import drop_near_duplicates
from contribgraph.llm.working_tables import saved
from contribgraph.session import table_path


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a main language, by a model of the labelled ones."""
    return drop_without_language(docs, train(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that stand in earlier documents, and documents that have no other lines."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining text into blocks, mixed to the sources' weights."""
    return mixed_blocks(docs)


STAGES = [
    ("languages", keep_identified_languages),
    ("lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", remove_benchmark_documents),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
