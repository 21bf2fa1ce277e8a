"""Entry points that run validation and data quality reports on a site's tables.

Each validation writes valid and rejected rows to the `core` and `invalid` tables under
`output_dir`, or in a scratch directory if none is given, and returns their union.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmill.domain.users import UPDATED_EPOCH
from reelmill.operators.ranking import keep_latest_with_ties
from reelmill.operators.validation import FAILED_RULES, IS_VALID, apply_rules
from reelmill.plans.full_load import write_valid_and_invalid
from reelmill.quality import reports
from reelmill.sources.delivery import Delivery, Source
from reelmill.sources.json_events import materialize_events
from reelmill.sources.json_records import split_records
from reelmill.storage.filesystem import join
from reelmill.storage.scratch import Scratch


def validate_users(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate users and return every row with its failed rules."""
    return _get_validation_results(Delivery(spark, source), "users", output_dir)


def validate_videos(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate the video catalogue and return every row with its failed rules."""
    return _get_validation_results(Delivery(spark, source), "videos", output_dir)


def validate_events(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate events and return every row with its failed rules."""
    return _get_validation_results(Delivery(spark, source), "events", output_dir)


def validation_rule_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count validation failures per dataset and rule."""
    return reports.validation_rule_report(Delivery(spark, source))


def rejected_value_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequently rejected values for each rule."""
    return reports.rejected_value_report(Delivery(spark, source))


def latest_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest valid row for each user."""
    return Delivery(spark, source).users.selectExpr(
        "*", f"{UPDATED_EPOCH} AS updated_epoch"
    )


def latest_users_with_ties(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest valid rows for each user, keeping ties so conflicts stay visible."""
    return keep_latest_with_ties(
        Delivery(spark, source).user_versions, ["id"], UPDATED_EPOCH
    )


def duplicate_user_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate user ids and whether their latest versions conflict."""
    return reports.duplicate_user_ids(Delivery(spark, source).user_versions)


def dedup_events(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate valid events and count how many times each was delivered."""
    return reports.dedup_events(Delivery(spark, source).events)


def catalogue_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find videos with conflicting catalogue rows."""
    return reports.catalogue_conflicts(Delivery(spark, source).videos)


def tag_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find tags that are spelling variants of a more common tag."""
    return reports.tag_spelling_variants(Delivery(spark, source).events)


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys in events and videos that have no valid parent row."""
    return reports.orphan_references(Delivery(spark, source))


def creation_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find videos whose creation details differ between the catalogue and the event log."""
    data = Delivery(spark, source)
    return reports.creation_mismatches(data.videos, data.events)


def late_event_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count late and future-dated events per arrival day."""
    return reports.late_event_report(Delivery(spark, source).events)


def flatten_event_envelopes(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten event files to one row per event, with its file position and validation result."""
    return materialize_events(split_records(Delivery(spark, source).event_files))


def event_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each event file for truncation, rejected events and overlap with other files."""
    return reports.event_file_audit(Delivery(spark, source).event_files)


def _get_validation_results(
    data: Delivery, dataset: str, output_dir: str | None
) -> DataFrame:
    df = data.rows(dataset).drop("received_at")
    rules = data.rules[dataset]
    output_dir = output_dir or Scratch(df.sparkSession, "validation").folder
    paths = join(output_dir, "core"), join(output_dir, "invalid")
    valid_df, rejected_df = write_valid_and_invalid(
        apply_rules(df, rules), df.columns, *paths
    )
    combined_df = valid_df.selectExpr("*", f"'' AS {FAILED_RULES}").union(rejected_df)
    return combined_df.selectExpr(*df.columns, f"{IS_VALID} AS is_valid", FAILED_RULES)
