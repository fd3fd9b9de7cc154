"""SQL text over a feed."""

from pyspark.sql import DataFrame

# The success feed with its time keys, five hours behind UTC, for use with `query_feed`.
SUCCESS_PROJECTION = r"""
WITH timed AS (
    SELECT *,
           CASE WHEN time_text RLIKE r'(?s)\A(?!0000)\d{4}-\d\d-\d\d.([01]\d|2[0-3]):[0-5]\d'
                THEN try_cast(concat(substr(time_text, 1, 10), ' ', substr(time_text, 12, 5))
                              AS TIMESTAMP_NTZ) - INTERVAL 5 HOURS
           END AS local_time
    FROM IDENTIFIER(:view)
)
SELECT component,
       CAST(CAST(local_time AS DATE) AS STRING) AS date_text,
       hour(local_time) AS hour_key,
       minute(local_time) - minute(local_time) % 15 AS minute_key,
       c_region,
       host,
       stream_id,
       CAST(failures AS BIGINT) AS error_count,
       CAST(successes AS BIGINT) AS success_count,
       success_rate,
       time_text
FROM timed
"""


def query_feed(feed: DataFrame, view_name: str, sql: str) -> DataFrame:
    """Offer the feed as a temporary view, which stays for later queries, and run SQL on it.

    The SQL may name the view itself, or refer to it as ``IDENTIFIER(:view)`` to work with any name.
    """
    feed.createOrReplaceTempView(view_name)
    return feed.sparkSession.sql(sql, args={"view": view_name})
