"""From raw documents to training sequences, in four stored stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of `documents`; the last returns their places in training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise.llm.near_duplicates import near_duplicates
from limitwise.llm.packing import pack_documents
from limitwise.llm.quality_ranking import THRESHOLD, learn_ranking, rank_documents
from limitwise.llm.quality_rules import judge_documents
from limitwise.llm.tables import read_table
from limitwise.session import stored
from limitwise.llm.tokens import default_tokenizer


def _kept(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in `ids` (id)."""
    return docs.join(ids.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops short and repetitive texts, and texts unlike those of their language."""
    return _kept(docs, judge_documents(docs).filter("kept"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that score below the threshold learned from labelled ones."""
    ranking = learn_ranking(docs, read_table(spark, data_dir, "labels"))
    return _kept(docs, rank_documents(docs, ranking).filter(F.col("score") >= THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles overlap by 80 % or more."""
    return _kept(docs, near_duplicates(docs).filter("id = component_id")).dropDuplicates(["doc_id"])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document in a training sequence."""
    return pack_documents(docs, default_tokenizer()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
