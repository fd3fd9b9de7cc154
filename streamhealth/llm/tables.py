"""Read corpus tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from streamhealth.sources.files import escape_glob


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following corpus tables by name.

    * ``documents``: doc_id, text, lang, source, n_chars
    * ``labels``: doc_id, quality, toxic; binary (0 or 1) labels for a subset of the documents
    * ``benchmark``: item_id, text; evaluation items that must be excluded from training data
    * ``pages``: page_id, url, html
    """
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
