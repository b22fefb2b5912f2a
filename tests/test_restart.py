"""A run that is stopped part-way and started again."""

from __future__ import annotations

import pytest

from geoenrich.plans import enrichment
from tests.conftest import compare_with_sql


def test_restart_ends_like_one_run(spark, small_dir):
    # raises if the first run completes
    compare_with_sql(enrichment.restart_after_stop(spark, small_dir), small_dir, enrichment.ENRICHED_ROWS_SQL)


def test_a_run_that_completes_is_reported(spark):
    with pytest.raises(enrichment.NotStopped):
        enrichment.stop_part_way(spark, lambda: None)


def test_other_failures_are_not_taken_for_a_stop(spark):
    with pytest.raises(ZeroDivisionError):
        enrichment.stop_part_way(spark, lambda: 1 / 0)
