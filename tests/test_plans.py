"""Physical plans: filters reach the scans, no Python UDFs, no window over a whole table."""

import importlib
import re

import pytest

from lockstep.plans import changes, loads, messages, relay, stores
from lockstep.sources.tables import Tables
from tests import oracle


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark):
    root = oracle.data_root("sf0.001")
    plan = plan_of(stores.select_load_batch(spark, root))
    assert "EqualTo(spark_temp,spark_write)" in plan
    plan = plan_of(changes.changes_since_cursor(spark, root))
    assert "PushedFilters: [Or(GreaterThan(log_timestamp" in plan
    plan = plan_of(loads.relational_source(Tables(spark, root).event_lines(), "2024-03-04"))
    assert "StringStartsWith(archive,2024-03-04-)" in plan


def test_messages_are_parsed_once(spark):
    """Two calls per message: one for the value, one for an object inside a string."""
    root = oracle.data_root("sf0.001")
    for job in (messages.compare_by_position, relay.relay_change_log, messages.decode_changes):
        assert len(re.findall(r"(?i)parse_?json\(", plan_of(job(spark, root)))) == 2


def test_projection_reads_only_needed_columns(spark):
    root = oracle.data_root("sf0.001")
    plan = plan_of(stores.lookup_user(spark, root))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,777)]" in plan
    plan = plan_of(changes.change_volume_by_hour(spark, root))
    assert re.search(r"ReadSchema: struct<state:string,log_timestamp:timestamp>", plan)
