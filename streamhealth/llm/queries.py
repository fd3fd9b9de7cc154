"""Queries that run the corpus operators with production settings on tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.llm.boilerplate import strip_boilerplate
from streamhealth.llm.columns import null_to_empty
from streamhealth.llm.divergence import evaluate_documents
from streamhealth.llm.document_classifier import train_classifier
from streamhealth.llm.language_model import score_texts, train_model
from streamhealth.llm.mixing import MixConfig, plan_mix, cycle_weights
from streamhealth.llm.near_duplicates import find_near_duplicate_groups
from streamhealth.llm.packing import plan_packing
from streamhealth.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from streamhealth.llm.sharding import assign_shards
from streamhealth.llm.site_quality import score_quality
from streamhealth.llm.source_audit import audit_sources
from streamhealth.llm.tables import read_corpus_table
from streamhealth.llm.tokenizing import tokenize
from streamhealth.llm.web import url_host, visible_text

MIX_CONFIG = MixConfig(weights=cycle_weights(5, 2, 1), volume=1.5, max_repeats=2)
NUM_SHARDS = 24
TOKENIZER_FILENAME = "word_bpe_49k.json"
END_TOKEN_ID = 2
SEQUENCE_TOKENS = 4096

_SQL_DIR = Path(__file__).parent / "sql"
NEAR_DUPLICATE_COMPONENTS_SQL = (_SQL_DIR / "near_duplicate_components.sql").read_text()
SOURCE_DIVERGENCE_SQL = (_SQL_DIR / "source_divergence.sql").read_text()


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return evaluate_documents(docs).drop("text", "lang")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based matches.

    A pattern-based span covers the full match, so an assignment's span includes the variable name.
    """
    secrets_df = find_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return secrets_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        F.sha2(_listed(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _listed(F.col("secrets"), "kind", "start", "end").alias("spans"),
        count_spans(RANDOM_KIND).alias("n_random"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    mix_df = plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG)
    return mix_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained by deduplication."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text, without boilerplate lines repeated across its site."""
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        visible_text(F.col("html")).alias("text"),
    )
    return strip_boilerplate(pages)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, keeping shards roughly equal in bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained with one of 7 folds held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", fold.eqNullSafe(2).alias("held_out")
    )
    model = train_model(docs.filter(~F.col("held_out")))
    return score_texts(docs, model, carry=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.summary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity risk scores and whether it is kept.

    These documents have no URL, so the source is used as the host and the language as the path.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    models = train_classifier(docs, labels)
    site_cols = {"host": F.col("source"), "path": F.col("lang")}
    scores = score_quality(docs, labels, models, **site_cols)
    return scores.drop("text_hash", "host", "path")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language and its overrepresented terms."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    tokens = tokenize(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path, END_TOKEN_ID
    )
    plan = plan_packing(tokens, SEQUENCE_TOKENS)
    pieces = plan.pieces().withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return plan.place(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _listed(structs: Column, *fields: str) -> Column:
    """Serialize an array of structs, with colons between fields and commas between structs."""
    serialized = F.transform(
        structs, lambda item: F.concat_ws(":", *(item[name] for name in fields))
    )
    return F.array_join(serialized, ",")
