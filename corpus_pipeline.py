"""Training data pipeline: filter, deduplicate, decontaminate, mix and shard raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last preserve the schema of ``docs`` and leave retained rows unchanged, so they inherit
their operators' handling of nulls, long texts, duplicate rows and extra columns. Empty input
produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.llm.decontamination import drop_contaminated
from streamhealth.llm.document_classifier import train_classifier
from streamhealth.llm.mixing import mix_documents
from streamhealth.llm.near_duplicates import drop_near_duplicates
from streamhealth.llm.queries import MIX_CONFIG, NUM_SHARDS
from streamhealth.llm.sharding import assign_shards
from streamhealth.llm.site_quality import drop_rejected, score_quality
from streamhealth.llm.tables import read_corpus_table
from streamhealth.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents. Without training labels, all documents are kept."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    site_columns = {"host": F.col("source"), "path": F.col("lang")}
    scores = score_quality(docs, labels, train_classifier(docs, labels), **site_columns)
    return drop_rejected(docs, scores, **site_columns)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the lowest doc_id. Empty texts aren't clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Texts without words are dropped."""
    return mix_documents(docs, MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's size, shard and slot, overwriting existing columns with the same names."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
