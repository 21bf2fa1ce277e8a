"""Divide users into segments by the tags of what they like, with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, xxhash64

from reelmill.domain.events import IS_LIKE
from reelmill.domain.tag_log import TagLog
from reelmill.functions.sql import aggregate_columns, alias_expressions
from reelmill.operators.joins import size_aware_join
from reelmill.operators.running import over_preceding, with_running_aggregates
from reelmill.operators.skew import HotKeys, apply_by_key, find_hot_keys
from reelmill.schemas import schema
from reelmill.session import shuffle_partitions
from reelmill.storage.scratch import Scratch

NUM_SEGMENTS = 12

# Learning ends when no centre moves further than this. Profiles have length 1.
_TOLERANCE = 0.01


def user_taste_segments(
    events: DataFrame, segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Each user with a tagged like: their `segment` and squared `distance` from its mean.

    A user's profile is their distinct likes per tag, scaled to length 1.
    """
    scratch = Scratch(events.sparkSession, "segments")
    likes = scratch.save(_count_likes_per_tag(events)).rows
    axes = scratch.save(_build_tag_index(likes))
    profiles = scratch.save(
        _with_features(_build_user_profiles(likes, axes.rows), axes.count)
    )
    tastes = (
        profiles.rows.select(xxhash64("features")).distinct().limit(segments).count()
    )
    if tastes > 1:
        learner = KMeans(k=tastes, seed=seed, maxIter=40, tol=_TOLERANCE, solver="row")
        members = (
            learner.setPredictionCol("segment")
            .fit(profiles.rows)
            .transform(profiles.rows)
        )
    else:
        members = profiles.rows.selectExpr("*", "0 AS segment")
    return _with_distances(members, scratch)


def _count_likes_per_tag(events: DataFrame) -> DataFrame:
    """Each user's `likes` per tag, and how many of them saw it `as_first_tag`."""

    def counted(likes: DataFrame, hot: HotKeys) -> DataFrame:
        return (
            likes.selectExpr("user_id", "posexplode(tags) AS (place, tag)")
            .groupBy("user_id", "tag")
            .agg(
                *alias_expressions(likes="count(*)", as_first_tag="count_if(place = 0)")
            )
        )

    busy = find_hot_keys(events.filter(IS_LIKE), ["user_id"])
    return apply_by_key(TagLog(events).likes_with_tags(), ["user_id"], counted, busy)


def _build_tag_index(likes: DataFrame) -> DataFrame:
    """Every tag that is in a profile, with an `axis` numbered from 0."""
    block = f"pmod(xxhash64(tag), {shuffle_partitions(likes.sparkSession)})"
    tags = likes.selectExpr("0 AS space", "tag", f"{block} AS block").distinct()
    numbered = with_running_aggregates(
        tags, ["space"], "block, tag", True, "block", axis=over_preceding("sum", "1")
    )
    return numbered.select("tag", "axis")


def _build_user_profiles(likes: DataFrame, axes: DataFrame) -> DataFrame:
    """Per user, the `entries` of likes per tag, their `length`, and the `tagged_likes`."""
    per_user = alias_expressions(
        entries="sort_array(collect_list(struct(axis, tag, likes)))",
        length="sqrt(sum(pow(likes, 2)))",
        tagged_likes="sum(as_first_tag)",
    )
    return size_aware_join(likes, axes, ["tag"]).groupBy("user_id").agg(*per_user)


def _with_features(profiles: DataFrame, size: int) -> DataFrame:
    """Add each profile as a sparse vector. No cast makes one, but the JSON reader does."""
    stored = f"struct(0 AS type, {size} AS size, entries.axis AS indices, entries.likes AS values)"
    text = expr(f"to_json(struct({stored} AS vector))")
    counted = profiles.withColumn(
        "counts", from_json(text, schema(vector=VectorUDT()))["vector"]
    )
    return (
        Normalizer(inputCol="counts", outputCol="features")
        .transform(counted)
        .drop("counts")
    )


def _with_distances(members: DataFrame, scratch: Scratch) -> DataFrame:
    """For a profile p of length 1 and a mean m, the squared distance is 1 - 2 p.m + m.m.

    Both broadcasts have one row per segment.
    """
    user = ["user_id", "tagged_likes", "segment"]
    cell = ["segment", "tag"]
    entries = members.selectExpr(*user, "length", "inline(entries)")
    weights = entries.selectExpr(*user, "tag", "likes / length AS weight")
    means = scratch.save(
        weights.groupBy(*cell)
        .agg(*aggregate_columns("sum", "weight"))
        .join(broadcast(members.groupBy("segment").count()), "segment")
        .selectExpr(*cell, "weight / count AS mean")
    ).rows
    mean_lengths = means.groupBy("segment").agg(
        *alias_expressions(mean_squared="sum(mean * mean)")
    )
    return (
        size_aware_join(weights, means, cell)
        .groupBy(*user)
        .agg(*alias_expressions(product="sum(weight * mean)"))
        .join(broadcast(mean_lengths), "segment")
        .selectExpr(*user, "greatest(1 - 2 * product + mean_squared, 0) AS distance")
    )
