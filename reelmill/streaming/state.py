"""Per-key state in the streaming state store, which batches can look up without a table scan."""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from reelmill.session import shuffle_partitions
from reelmill.storage.filesystem import FileSystem
from reelmill.streaming.runner import StreamJob

# Maps (key, current state or None, new rows) to (new state, output rows).
StateUpdateFn = Callable[[int, list | None, list[list]], tuple[list, list[tuple]]]

# Spark's call overhead per state entry is comparable to reading hundreds of keys from one, so keys
# are hashed into buckets that each share an entry.
_ENTRIES_PER_PARTITION = 128


def keep_latest_in_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key within each Arrow batch, without a shuffle. Nulls rank lowest.

    Streams do not allow an aggregation before keyed state, so this pre-reduces hot keys instead.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            sorted_batch = batch.sort_by([(name, "descending") for name in order_by])
            indexed_keys = pa.table(sorted_batch.select(keys)).append_column(
                "_row", [range(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield sorted_batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def update_state_by_key(
    df: DataFrame, update_fn: StateUpdateFn, output_schema: StructType, job: StreamJob
) -> DataFrame:
    """Apply `update_fn` to each key in each batch and return its output rows.

    The first column is the key and is omitted from the rows passed to `update_fn`. State is
    serialized as JSON. Requires update output mode.
    """

    def update_bucket(bucket_key, pdfs, state):
        state_by_key = json.loads(state.get[0]) if state.exists else {}
        rows_by_key, output_rows = defaultdict(list), []
        for pdf in pdfs:
            for key, *row, _ in pdf.to_numpy(object).tolist():
                rows_by_key[key].append(row)
        for key, key_rows in rows_by_key.items():
            state_by_key[str(key)], results = update_fn(
                key, state_by_key.get(str(key)), key_rows
            )
            output_rows += results
        state.update((json.dumps(state_by_key),))
        yield pd.DataFrame(output_rows, columns=output_schema.names, dtype=object)

    bucket_expr = f"pmod(xxhash64({df.columns[0]}), {_get_state_entry_count(df.sparkSession, job)}) AS entry"
    grouped = df.selectExpr("*", bucket_expr).groupBy("entry")
    no_timeout = GroupStateTimeout.NoTimeout
    return grouped.applyInPandasWithState(
        update_bucket, output_schema, "values string", "update", no_timeout
    )


def _get_state_entry_count(spark: SparkSession, job: StreamJob) -> int:
    """Return the state entry count, derived from the partition count and fixed on the first run."""
    path = job.path("state_entries")
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        num_partitions = job.state_partitions or shuffle_partitions(spark)
        fs.create_text(path, str(_ENTRIES_PER_PARTITION * num_partitions))
    return int(fs.read_text(path))
