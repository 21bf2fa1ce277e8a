"""User profile validation and selection of the latest version."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from reelmill.functions.sql import alias_expressions, is_in
from reelmill.functions.text import matches
from reelmill.functions.time import parse_dotted_time
from reelmill.operators.merging import Merge
from reelmill.operators.validation import Rules, valid_filter_sql
from reelmill.schemas import USER_SCHEMA

# Allowed values for profile fields.
COUNTRIES = ("US", "CA", "UK")
SUBSCRIPTIONS = ("0", "1")
EMAIL_PATTERN = r"[\w.-]+@[\w.-]+\.\w+"

# Profile attributes, in tie-breaking order for versions with the same timestamp.
PROFILE = "struct(fname, lname, email, country, subscription, categories)"

UPDATED_EPOCH = parse_dotted_time("updated")
IS_SUBSCRIBER = "subscription = '1'"
# The distinct tags a user declared as interests; null if `categories` is null.
INTERESTS = "array_distinct(array_remove(split(categories, ';'), ''))"

LATEST_VERSION = Merge.latest(USER_SCHEMA.names, ["id"], [UPDATED_EPOCH])


def user_rules(countries: Collection[str] = COUNTRIES) -> Rules:
    """Return the validation rules a profile version must pass to be loaded into the core table."""
    return {
        "id": "id IS NOT NULL",
        "fname": "fname <> ''",
        "lname": "lname <> ''",
        "email": matches("email", EMAIL_PATTERN),
        "country": is_in("country", countries),
        "subscription": is_in("subscription", SUBSCRIPTIONS),
        "updated": f"{UPDATED_EPOCH} IS NOT NULL",
    }


def valid_users(df: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return all profile versions that pass user validation."""
    return df.filter(valid_filter_sql(rules or user_rules())).selectExpr(
        *USER_SCHEMA.names
    )


def current_users(versions: DataFrame) -> DataFrame:
    """Return the latest of each user's valid versions by `updated`, regardless of arrival order."""
    return LATEST_VERSION(versions.selectExpr(*USER_SCHEMA.names))


def versions_by_time(versions: DataFrame) -> DataFrame:
    """Deduplicate versions to one `profile` struct per user `id` and `valid_from` second."""
    grouped_versions = versions.groupBy(
        "id", *alias_expressions(valid_from=UPDATED_EPOCH)
    )
    return grouped_versions.agg(*alias_expressions(profile=f"max({PROFILE})"))
