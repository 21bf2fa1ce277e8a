"""Data quality reports that give upstream producers actionable feedback on a delivery."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelmill.domain.events import CREATED, event_rules, valid_events
from reelmill.domain.tags import explode_tag_events
from reelmill.domain.users import UPDATED_EPOCH
from reelmill.domain.videos import CREATION_EPOCH, IS_PUBLIC
from reelmill.functions.sql import (
    aggregate_columns,
    alias_expressions,
    join_matching_names,
    quoted,
)
from reelmill.functions.time import DAY, HOUR, epoch_seconds, floor_to
from reelmill.operators.validation import (
    valid_filter_sql,
    top_rejected_values,
    build_rule_report,
)
from reelmill.schemas import EVENT_SCHEMA, USER_SCHEMA, VIDEO_SCHEMA
from reelmill.sources.delivery import Delivery
from reelmill.sources.json_events import materialize_events
from reelmill.sources.json_records import ENDS_INSIDE_RECORD, IS_CLOSING_ROW, scan_files


def validation_rule_report(data: Delivery) -> DataFrame:
    """Count failures per dataset and rule, showing which rules reject the most rows."""
    reports = {
        name: build_rule_report(data.rows(name), rules)
        for name, rules in data.rules.items()
    }
    return _union_with_label(reports, "dataset")


def rejected_value_report(data: Delivery, top_n: int = 5) -> DataFrame:
    """Return each rule's top rejected values, showing whether to fix the producer or the rule."""
    reports = {
        name: top_rejected_values(data.rows(name), rules, top_n)
        for name, rules in data.rules.items()
    }
    return _union_with_label(reports, "dataset")


def duplicate_user_ids(versions_df: DataFrame) -> DataFrame:
    """Find ids with multiple valid rows. `latest_distinct_rows` above 1 indicates a conflict."""
    per_id_aggs = alias_expressions(
        row_count="sum(latest_rows)",
        distinct_rows="sum(latest_distinct_rows)",
        latest="max(struct(latest_epoch, latest_rows, latest_distinct_rows))",
    )
    return (
        versions_df.groupBy(*USER_SCHEMA.names)
        .count()
        .groupBy("id", *alias_expressions(latest_epoch=UPDATED_EPOCH))
        .agg(
            *alias_expressions(
                latest_rows="sum(count)", latest_distinct_rows="count(*)"
            )
        )
        .groupBy("id")
        .agg(*per_id_aggs)
        .filter("row_count > 1")
        .select("id", "row_count", "distinct_rows", "latest.*")
    )


def dedup_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate events, adding the number of `copies` and the earliest arrival time."""
    delivery_aggs = alias_expressions(
        copies="count(*)", first_received=epoch_seconds("min(received_at)")
    )
    return events_df.groupBy(*EVENT_SCHEMA.names).agg(*delivery_aggs)


def catalogue_conflicts(videos_df: DataFrame) -> DataFrame:
    """Find videos whose valid rows conflict, listing the column names in `conflicting_fields`."""
    conflict_conditions = {
        name: f"min({name}) <> max({name})"
        for name in VIDEO_SCHEMA.names
        if name != "id"
    }
    conflict_aggs = alias_expressions(
        listings="count(*)",
        public_listings=f"count_if({IS_PUBLIC})",
        conflicting_fields=join_matching_names(conflict_conditions),
    )
    return (
        videos_df.groupBy(*alias_expressions(video_id="id"))
        .agg(*conflict_aggs)
        .filter("conflicting_fields <> ''")
    )


def tag_spelling_variants(events_df: DataFrame) -> DataFrame:
    """Find tags that differ from a more common one only in case, outer spaces or Unicode form.

    The marts match tags exactly, so each variant lowers the like count of the most common spelling.
    """
    spellings_df = (
        explode_tag_events(events_df)
        .groupBy("tag")
        .agg(*alias_expressions(mentions="count(*)"))
        .selectExpr("*", "collate(trim(tag), 'UNICODE_CI') AS word")
    )
    canonical_df = spellings_df.groupBy("word").agg(
        *alias_expressions(usual="min(struct(-mentions, tag, mentions))")
    )
    return (
        spellings_df.join(canonical_df, "word")
        .filter("tag <> usual.tag")
        .selectExpr(
            "tag",
            "mentions",
            "usual.tag AS usual_tag",
            "usual.mentions AS usual_mentions",
        )
    )


def orphan_references(data: Delivery) -> DataFrame:
    """Find foreign keys in valid rows that have no valid parent, flagging rejected parents."""

    def find_orphans(
        child_df: DataFrame, foreign_key: str, parent_dataset: str
    ) -> DataFrame:
        references_df = (
            child_df.groupBy(foreign_key).count().toDF("missing_id", "referring_rows")
        )
        accepted_aggs = alias_expressions(
            accepted=f"max({valid_filter_sql(data.rules[parent_dataset])} IS TRUE)"
        )
        parent_df = (
            data.rows(parent_dataset)
            .groupBy(*alias_expressions(missing_id="id"))
            .agg(*accepted_aggs)
        )
        return (
            references_df.join(parent_df, "missing_id", "left")
            .filter("accepted IS NOT TRUE")
            .selectExpr(
                "missing_id", "referring_rows", "accepted IS NOT NULL AS was_rejected"
            )
        )

    orphans_by_relation = {
        "event_user": find_orphans(data.events, "user_id", "users"),
        "event_video": find_orphans(data.events, "video_id", "videos"),
        "video_creator": find_orphans(data.videos, "creator_id", "users"),
    }
    return _union_with_label(orphans_by_relation, "relation")


def creation_mismatches(videos_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Find videos whose earliest catalogue row and earliest `created` event do not match."""

    def get_earliest_creation(
        df: DataFrame, id_col: str, time_sql: str, creator_col: str, prefix: str
    ) -> DataFrame:
        creation_sql = f"min(struct({time_sql} AS {prefix}_time, {creator_col} AS {prefix}_creator))"
        per_video_df = df.groupBy(*alias_expressions(video_id=id_col)).agg(
            *alias_expressions(creation=creation_sql)
        )
        return per_video_df.select("video_id", "creation.*")

    catalogue_df = get_earliest_creation(
        videos_df, "id", CREATION_EPOCH, "creator_id", "catalogue"
    )
    created_events_df = events_df.filter(f"event = {quoted(CREATED)}")
    log_df = get_earliest_creation(
        created_events_df, "video_id", "timestamp", "user_id", "log"
    )
    issue_sql = """CASE
        WHEN catalogue_time IS NULL THEN 'not_in_catalogue'
        WHEN log_time IS NULL THEN 'not_in_log'
        WHEN catalogue_creator <> log_creator THEN 'creator_differs'
        WHEN catalogue_time <> log_time THEN 'time_differs'
    END AS issue"""
    compared_cols = ["catalogue_creator", "catalogue_time", "log_creator", "log_time"]
    joined_df = catalogue_df.join(log_df, "video_id", "full")
    return joined_df.selectExpr("video_id", issue_sql, *compared_cols).filter(
        "issue IS NOT NULL"
    )


def late_event_report(events_df: DataFrame) -> DataFrame:
    """Count late-arriving and future-dated events per UTC arrival day."""
    delay_aggs = alias_expressions(
        events="count(*)",
        over_hour=f"count_if(delay > {HOUR})",
        over_day=f"count_if(delay > {DAY})",
        from_future="count_if(delay < 0)",
        max_delay="max(delay)",
    )
    return (
        events_df.selectExpr(f"{epoch_seconds('received_at')} AS received", "timestamp")
        .select(
            *alias_expressions(
                day_start=floor_to("received", DAY), delay="received - timestamp"
            )
        )
        .groupBy("day_start")
        .agg(*delay_aggs)
    )


def event_file_audit(files_df: DataFrame) -> DataFrame:
    """Report each event file's record count, truncation, rejected events and overlap.

    `seen_before` counts the file's distinct events that first appear in an earlier file, by name.
    Deriving it from each event's first occurrence avoids comparing files pairwise.
    """
    # Closing rows pass through the decoder as malformed records, so files are scanned only once.
    file_summary_cols = alias_expressions(
        records=f"if({IS_CLOSING_ROW}, record_no - 1, NULL)",
        truncated=ENDS_INSIDE_RECORD,
    )
    records_df = scan_files(files_df).withColumn(
        "record", expr(f"if({IS_CLOSING_ROW}, '', record)")
    )
    event_counts_df = (
        materialize_events(records_df)
        .groupBy("file_name", *file_summary_cols, *EVENT_SCHEMA.names)
        .count()
    )
    is_valid_sql = f"({valid_filter_sql(event_rules())} IS TRUE)"
    file_stats_df = event_counts_df.groupBy("file_name").agg(
        *aggregate_columns("max", "records", "truncated"),
        *alias_expressions(
            valid_events=f"sum(if({is_valid_sql}, count, 0))",
            invalid_events=f"sum(if({is_valid_sql} OR records IS NOT NULL, 0, count))",
            distinct_events=f"count_if({is_valid_sql})",
        ),
    )
    new_event_counts_df = (
        valid_events(event_counts_df)
        .groupBy(*EVENT_SCHEMA.names)
        .agg(*aggregate_columns("min", "file_name"))
        .groupBy("file_name")
        .agg(*alias_expressions(new_events="count(*)"))
    )
    seen_before_sql = "distinct_events - coalesce(new_events, 0) AS seen_before"
    audit_df = file_stats_df.join(new_event_counts_df, "file_name", "left")
    return audit_df.selectExpr(*file_stats_df.columns, seen_before_sql)


def _union_with_label(dfs_by_label: dict[str, DataFrame], label_col: str) -> DataFrame:
    labelled_dfs = [
        df.selectExpr(f"{quoted(label)} AS {label_col}", "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
