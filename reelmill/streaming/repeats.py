"""Skew-tolerant deduplication for streams.

Streaming `dropDuplicates` shuffles every duplicate to the single task that holds its state. An
aggregation combines duplicates before the shuffle; a row is new if it has appeared in only one batch.
"""

from pyspark.sql import DataFrame

from reelmill.functions.sql import alias_expressions

# In a stream this is the batch start time, with millisecond precision. It identifies the batch,
# and Spark restores the same value when it replays a batch.
BATCH_TIME = "current_timestamp()"


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires update output mode."""
    return (
        df.selectExpr("*", f"{BATCH_TIME} AS _batch")
        .groupBy(*df.columns)
        .agg(*alias_expressions(_is_new="min(_batch) = max(_batch)"))
        .filter("_is_new")
        .drop("_is_new")
    )
