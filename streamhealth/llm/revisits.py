"""Resolve "304 Not Modified" revisit records to the content of their original responses.

The as-of join uses only timestamps and hashes. Captures are first reduced to one row per URL and
timestamp, then searched within each hour and across hours, so frequently polled URLs do not cause
skew. Only payloads referenced by a revisit are shuffled, and only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.llm.rows import broadcast_if_small
from streamhealth.llm.warc import get_header_value
from streamhealth.llm.web import canonical_url
from streamhealth.scratch import materialize

# Headers updated by a 304 response (RFC 9110, 15.4.5). None of them describes the payload bytes.
UPDATED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
REVISITS_PER_TASK = 2000


def resolve_revisits(
    records: DataFrame, updated_headers: Sequence[str] = UPDATED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``parse_records``.

    A revisit's original is the latest strictly earlier, complete 200 response with the same
    canonical URL. Returns record_id, url, time, ``outcome``, original_id and original_time. A
    ``resolved`` revisit also gets the original's ``payload`` and ``headers``, with those listed in
    ``updated_headers`` replaced by the revisit's values. The other outcomes are:

    * ``invalid``: the revisit has no parseable URL or time.
    * ``no_original``: there is no earlier full response.
    * ``mismatch``: the payload digests or the validators differ. ETags are compared if both records
      have one, and a strong revisit ETag requires a strong original ETag; otherwise Last-Modified
      is compared.
    * ``unvalidated``: the records have no validator or digest in common.

    Responses with a null URL or time are never matched. Timestamp ties are broken by the greatest
    record_id. Duplicate responses are deduplicated, while duplicate revisits each produce a row.
    Payloads may be empty or of any length. Other columns are ignored, and empty input gives empty
    output.
    """
    fields = ("record_id", "url", "time", "payload_digest", "headers")
    is_full_response = (
        (F.col("type") == "response") & (F.col("status") == 200) & F.col("complete")
    )
    is_revisit = (F.col("type") == "revisit") & F.col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    content_hash = F.xxhash64(*fields, "payload")
    captures_df = materialize(
        records.filter(is_full_response | is_revisit).select(
            "record_id",
            canonical_url(F.col("url")).alias("url"),
            "time",
            F.when(is_full_response, content_hash).alias("content"),
            F.when(
                ~F.coalesce(is_full_response, F.lit(False)), F.struct(*fields[3:])
            ).alias("revisit"),
        )
    )
    revisits_df = captures_df.filter(F.col("revisit").isNotNull()).drop("content")
    keyed_revisits_df = materialize(
        revisits_df.join(
            _find_latest_prior_response(captures_df), ["url", "time"], "left"
        )
    )

    # Salt the join to avoid skew: replicate originals with many revisits across salts ("lanes"),
    # and distribute their revisits over those salts.
    salt_counts = keyed_revisits_df.filter(F.col("content").isNotNull()).groupBy(
        "content"
    )
    salt_counts = materialize(
        salt_counts.agg(F.ceil(F.count("*") / REVISITS_PER_TASK).alias("lanes"))
    )
    salt_counts = broadcast_if_small(salt_counts)
    salt_hash = F.xxhash64("record_id", "time")
    keyed_revisits_df = keyed_revisits_df.join(
        salt_counts, "content", "left"
    ).withColumn("lane", F.coalesce(F.pmod(salt_hash, "lanes"), salt_hash))
    originals_df = (
        records.filter(is_full_response)
        .select(
            content_hash.alias("content"),
            F.struct(*fields, "payload").alias("original"),
        )
        .join(salt_counts, "content")
        .select(
            "content",
            "original",
            F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
        )
        .dropDuplicates(["content", "lane"])
    )
    joined_df = keyed_revisits_df.join(
        originals_df, ["content", "lane"], "left"
    ).withColumn("outcome", _classify_revisit())
    is_resolved = F.col("outcome") == "resolved"
    return joined_df.select(
        "record_id",
        "url",
        "time",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.time").alias("original_time"),
        F.when(is_resolved, _merge_headers(updated_headers)).alias("headers"),
        F.when(is_resolved, F.col("original.payload")).alias("payload"),
    )


def _find_latest_prior_response(captures_df: DataFrame) -> DataFrame:
    """Return the ``content`` hash of the latest earlier response for each URL and timestamp."""
    response = F.when(
        F.col("content").isNotNull(), F.struct("time", "record_id", "content")
    )
    timestamps_df = (
        captures_df.filter(F.col("url").isNotNull() & F.col("time").isNotNull())
        .groupBy("url", "time")
        .agg(F.max(response).alias("response"))
        .withColumn("hour", F.floor(F.unix_seconds("time") / 3600))
    )

    def get_prior_response(partition_cols: list[str], order_col: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("response").over(preceding_window)

    hourly_df = timestamps_df.groupBy("url", "hour").agg(
        F.max("response").alias("response")
    )
    prior_hours_df = hourly_df.select(
        "url", "hour", get_prior_response(["url"], "hour").alias("carried")
    )
    same_hour_df = timestamps_df.withColumn(
        "within", get_prior_response(["url", "hour"], "time")
    )
    return same_hour_df.join(prior_hours_df, ["url", "hour"]).select(
        "url", "time", F.coalesce("within", "carried")["content"].alias("content")
    )


def _classify_revisit() -> Column:
    def get_header_pair(name: str) -> list[Column]:
        return [
            get_header_value(F.col(f"{side}.headers"), name)
            for side in ("revisit", "original")
        ]

    revisit_etag, original_etag = get_header_pair("etag")
    etag_matches = (revisit_etag == original_etag) | (
        revisit_etag == F.concat(F.lit("W/"), original_etag)
    )
    revisit_modified, original_modified = get_header_pair("last-modified")
    digest_matches = F.lower("revisit.payload_digest") == F.lower(
        "original.payload_digest"
    )
    is_valid = F.coalesce(
        etag_matches, revisit_modified == original_modified, digest_matches
    )
    return (
        F.when(F.col("url").isNull() | F.col("time").isNull(), "invalid")
        .when(F.col("original").isNull(), "no_original")
        .when(~is_valid | ~digest_matches, "mismatch")
        .when(is_valid, "resolved")
        .otherwise("unvalidated")
    )


def _merge_headers(updated_headers: Sequence[str]) -> Column:
    revisit_headers = F.coalesce("revisit.headers", F.array())
    updated_names = [name.lower() for name in updated_headers]
    overrides = F.filter(
        revisit_headers, lambda header: header["name"].isin(updated_names)
    )
    unchanged = F.filter(
        "original.headers",
        lambda header: ~(
            header["name"].isin(updated_names)
            & F.array_contains(revisit_headers["name"], header["name"])
        ),
    )
    return F.concat(unchanged, overrides)
