"""Analytics job that builds the four data marts from the three core tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from reelmill.analytics import marts
from reelmill.functions.sql import quoted
from reelmill.operators.skew import find_hot_keys
from reelmill.plans.lake import CoreTables
from reelmill.session import run_concurrently
from reelmill.storage.filesystem import join
from reelmill.storage.scratch import materialize
from reelmill.storage.tables import overwrite

# Key columns and measure columns of each mart.
MART_LAYOUTS = {
    "top_liked_videos": (["video_id"], ["count"]),
    "average_like_comment_time_difference": (
        ["user_id", "video_id"],
        ["avg_time_diff"],
    ),
    "user_stats": (["user_id"], ["likes_count", "comments_count"]),
    "likes_by_category": (["category"], ["count"]),
}


def build_datamarts(
    spark: SparkSession,
    core_dir: str,
    mart_dir: str,
    *,
    deduplicate: bool = False,
    credit_per_like: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the four marts under `mart_dir` and return the written tables, keyed by name.

    With `deduplicate`, duplicate events and duplicate public video records are counted once.
    With `credit_per_like`, a like is counted once per tag in the `likes_by_category` mart.
    """
    core = CoreTables(spark, core_dir)
    users_df = core.users
    videos_df = core.videos
    events_df = core.events
    if deduplicate:
        videos_df = videos_df.select("id", "private").distinct()
        events_df = materialize(_deduplicate_events(events_df), "distinct-events")
    hot_keys = find_hot_keys(events_df, ["video_id"])
    build_category_mart = (
        marts.likes_by_category_per_like if credit_per_like else marts.likes_by_category
    )
    mart_dfs = {
        "top_liked_videos": marts.top_liked_videos(events_df),
        "average_like_comment_time_difference": marts.average_like_comment_time_difference(
            events_df
        ),
        "user_stats": marts.user_stats(users_df, videos_df, events_df, hot_keys),
        "likes_by_category": build_category_mart(events_df, hot_keys),
    }
    writes = [
        partial(overwrite, df, join(mart_dir, name)) for name, df in mart_dfs.items()
    ]
    return dict(zip(mart_dfs, run_concurrently(spark, *writes)))


def collect_mart_measures(mart_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all marts into one table of `mart`, `item`, `measure` and `value` to compare runs."""

    def unpivot_mart(name: str, df: DataFrame) -> DataFrame:
        keys, measures = MART_LAYOUTS[name]
        labelled_df = df.selectExpr(
            f"{quoted(name)} AS mart",
            f"concat_ws(':', {', '.join(keys)}) AS item",
            *[f"double({measure}) AS {measure}" for measure in measures],
        )
        return labelled_df.unpivot(["mart", "item"], measures, "measure", "value")

    return reduce(
        DataFrame.union, [unpivot_mart(name, df) for name, df in mart_dfs.items()]
    )


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate on all columns. No mart reads comments, so long ones are shuffled as hashes."""
    comment_digest_sql = (
        "if(octet_length(comment) < 64, comment, sha2(comment, 256)) AS comment"
    )
    return (
        events_df.selectExpr("* EXCEPT (comment)", comment_digest_sql)
        .distinct()
        .drop("comment")
    )
