"""Hourly pipeline: load users, videos and events in that order, then build the marts.

An external scheduler is responsible for triggering it.
"""

import logging
import time
from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from reelmill.domain.users import COUNTRIES, user_rules
from reelmill.domain.videos import WATCH_URL_PREFIX, video_rules
from reelmill.functions.sql import alias_expressions, quoted
from reelmill.functions.time import MINUTE
from reelmill.plans.datamarts import build_datamarts
from reelmill.plans.events import load_events_by_file
from reelmill.plans.full_load import LoadResult, load_events, load_videos
from reelmill.plans.lake import Lake
from reelmill.plans.users import load_users_by_file
from reelmill.streaming.runner import FILES_PER_BATCH

RETRY_DELAY = 5 * MINUTE

log = logging.getLogger(__name__)


def run_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    countries: Collection[str] = COUNTRIES,
    url_prefix: str = WATCH_URL_PREFIX,
    new_events_only: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    retry_delay: float = RETRY_DELAY,
) -> dict[str, LoadResult]:
    """Run the three loads in order. Each is retried once; a second failure aborts the run.

    Events are fully reloaded by default. With `new_events_only`, files are appended and archived.
    """
    load_new_events = partial(load_events_by_file, files_per_batch=files_per_batch)
    loaders = {
        "users": partial(
            load_users_by_file,
            rules=user_rules(countries),
            files_per_batch=files_per_batch,
        ),
        "videos": partial(load_videos, rules=video_rules(url_prefix)),
        "events": load_new_events if new_events_only else load_events,
    }
    lake = Lake(data_dir)
    return {
        dataset: _run_with_retry(
            partial(loader, spark, lake.folders(dataset)), dataset, retry_delay
        )
        for dataset, loader in loaders.items()
    }


def run_pipeline(
    spark: SparkSession,
    data_dir: str,
    *,
    deduplicate: bool = False,
    credit_per_like: bool = False,
    **load_options,
) -> dict[str, DataFrame]:
    """Run the three loads and, if all succeed, build the marts from the resulting core tables."""
    run_loads(spark, data_dir, **load_options)
    lake = Lake(data_dir)
    return build_datamarts(
        spark,
        lake.core,
        lake.marts,
        deduplicate=deduplicate,
        credit_per_like=credit_per_like,
    )


def reconcile_row_counts(load_results: Mapping[str, LoadResult]) -> DataFrame:
    """Compare each dataset's input row count with the row counts of its output tables.

    `rows_superseded` counts valid rows replaced by another version of the same ID. If no rows
    were lost or duplicated, `rows_read` equals the sum of the other three counts.
    """

    def reconcile_dataset(dataset: str, result: LoadResult) -> DataFrame:
        count_exprs = alias_expressions(
            dataset=quoted(dataset),
            rows_read=f"{result.rows_read}L",
            rows_invalid="count_if(NOT in_core)",
            rows_superseded=f"{result.rows_valid}L - count_if(in_core)",
            rows_core="count_if(in_core)",
        )
        stored_df = result.core.selectExpr("true AS in_core").union(
            result.invalid.selectExpr("false")
        )
        return stored_df.agg(*count_exprs)

    return reduce(
        DataFrame.union,
        [
            reconcile_dataset(dataset, result)
            for dataset, result in load_results.items()
        ],
    )


def _run_with_retry(
    loader: Callable[[], LoadResult], dataset: str, delay: float
) -> LoadResult:
    try:
        return loader()
    except Exception:
        log.exception(
            "The load of %s failed; trying once more in %s seconds", dataset, delay
        )
    time.sleep(delay)
    return loader()
