"""Test that validation rules require only the columns they reference, regardless of type."""

from reelmill.domain.events import event_rules
from reelmill.domain.users import current_users, user_rules
from reelmill.domain.videos import video_rules
from reelmill.operators.validation import apply_rules, split
from reelmill.schemas import TEXT, USER_SCHEMA, VIDEO_SCHEMA, schema
from tests.support import assert_rows, make_df, user, make_video


def test_users_are_validated_before_selecting_latest_record(spark):
    older = user(0, "01.02.2024T09:00:00")
    newer = user(0)
    latest_invalid = user(0, "02.02.2024T10:00:00", email="none", subscription="yes")
    valid_df, rejected_df = split(
        apply_rules(
            make_df(spark, [newer, older, latest_invalid], USER_SCHEMA), user_rules()
        )
    )
    assert_rows(current_users(valid_df), [newer])
    assert_rows(rejected_df, [(*latest_invalid, "email,subscription")])


def test_video_rules_accept_string_columns(spark):
    valid_video = make_video("1", creator="2", private="1")
    invalid_video = make_video(
        "2", url="nowhere", created="today", creator="me", private="no"
    )
    df = make_df(
        spark,
        [valid_video, invalid_video],
        schema(**dict.fromkeys(VIDEO_SCHEMA.names, TEXT)),
    )
    valid_df, rejected_df = split(apply_rules(df, video_rules()))
    assert_rows(valid_df, [valid_video])
    assert_rows(rejected_df, [(*invalid_video, "url,creation_timestamp,private")])


def test_event_rules_accept_alternative_schema(spark):
    schema_ddl = (
        "user_id int, video_id int, event string, timestamp long, tags array<string>"
    )
    df = spark.createDataFrame(
        [(1, 2, "created", 9, ["a"]), (1, 2, "like", None, None)], schema_ddl
    )
    assert_rows(
        apply_rules(df, event_rules()).select("failed_rules"), [("",), ("timestamp",)]
    )
