"""Suggest tags for a video from co-occurrences of title words and tags.

A tag's score is the maximum smoothed P(tag | word) over the words in the title. A title's top k
tags are therefore among the top k tags of its words, so no other tags need to be scored.
"""

from pyspark.sql import Column, DataFrame

from reelmill.domain.tags import current_tags
from reelmill.functions.sql import aggregate_columns, alias_expressions
from reelmill.operators.joins import salted_join
from reelmill.operators.ranking import top_n_per_group
from reelmill.storage.scratch import materialize

NUM_SUGGESTIONS = 3

_WORDS = r"array_distinct(regexp_extract_all(title, r'[\p{L}\p{M}\p{N}]+', 0))"
# Added to each word's video count so that rare words do not get overconfident scores.
_SMOOTHING = 3
# The most used tags pad short lists, with scores too low to outrank any word-based suggestion.
_FALLBACK_SCORE = 1e-15


def suggest_video_tags(
    videos: DataFrame,
    events: DataFrame,
    holdout_condition: str = "false",
    top_k: int = NUM_SUGGESTIONS,
) -> DataFrame:
    """Return the top tags for each video in the catalog, based only on its title.

    `holdout_condition` is a SQL predicate on `video_id` for videos to exclude from training.
    """
    tags_by_video = current_tags(events.filter(f"NOT ({holdout_condition})")).groupBy(
        "video_id"
    )
    titles = (
        videos.groupBy(*alias_expressions(video_id="id"))
        .agg(*alias_expressions(title="lower(min(name))"))
        .selectExpr("video_id", f"{_WORDS} AS words")
        .join(
            tags_by_video.agg(*alias_expressions(tags="collect_list(tag)")),
            "video_id",
            "left",
        )
    )
    titles = materialize(titles, "titles")
    training = titles.filter("tags IS NOT NULL")

    title_words = titles.selectExpr("video_id", "explode(words) AS word")
    candidates = salted_join(title_words, _train_word_model(training, top_k), ["word"])
    fallback = titles.withColumn("most_used", _get_most_used_tags(training, top_k))
    scores = (
        candidates.select("video_id", "tag", "score")
        .union(fallback.selectExpr("video_id", "inline(most_used)"))
        .groupBy("video_id", "tag")
        .agg(*aggregate_columns("max", "score"))
    )
    return top_n_per_group(scores, ["video_id"], "score DESC, tag", top_k)


def _train_word_model(training: DataFrame, top_k: int) -> DataFrame:
    """Return the top co-occurring tags per `word`, with the smoothed P(tag | word) as `score`."""
    word_tags = training.selectExpr("explode(words) AS word", "tags")
    cooccurrences = (
        word_tags.selectExpr("word", "explode(tags) AS tag")
        .groupBy("word", "tag")
        .count()
    )
    return (
        top_n_per_group(cooccurrences, ["word"], "count DESC, tag", top_k)
        .join(
            word_tags.groupBy("word").agg(*alias_expressions(videos="count(*)")), "word"
        )
        .selectExpr("word", "tag", f"count / (videos + {_SMOOTHING}) AS score")
    )


def _get_most_used_tags(training: DataFrame, top_k: int) -> Column:
    """Return a scalar subquery with an array of the most used tags and their fallback scores."""
    return (
        training.selectExpr("explode(tags) AS tag")
        .groupBy("tag")
        .agg(*alias_expressions(score=f"log1p(count(*)) * {_FALLBACK_SCORE}D"))
        .orderBy("score", "tag", ascending=[False, True])
        .limit(top_k)
        .selectExpr("collect_list(struct(tag, score))")
        .scalar()
    )
