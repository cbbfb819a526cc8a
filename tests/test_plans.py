"""Physical plan properties that determine whether a job scales on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tellerline.catalog import discover_jobs
from tellerline.scale import scratch
from tellerline.scale.joins import lookup
from tellerline.scale.limits import BROADCAST_ROWS_SETTING
from tellerline.session import overridden
from tellerline.sources.files import Location

JOBS = discover_jobs()
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("senior_high_earners", "LessThan(start_date,", "address"),
        (
            "recent_multi_department",
            "GreaterThanOrEqual(movement_date,",
            "old_department_id",
        ),
        ("employees_on_maternity", "EqualTo(status,maternity)", "salary"),
        ("employee_movements", "EqualTo(kind,move_employee)", "address"),
        ("client_total_balances", "EqualTo(currency_to,BGN)", "account_name"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, sample_bank, plan_of, name, pushed, unread
):
    plan = plan_of(JOBS[name](spark, sample_bank))
    assert pushed in plan
    assert unread not in plan


def test_top_earners_limit_is_applied_before_shuffle(spark, sample_bank, plan_of):
    plan = plan_of(JOBS["top_earners_per_department"](spark, sample_bank), "simple")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_rates_are_broadcast_only_within_row_limit(spark, sample_bank, plan_of):
    with overridden(spark, NO_AUTOMATIC_BROADCAST):
        within_limit_plan = plan_of(JOBS["convert_amounts"](spark, sample_bank))
        with overridden(spark, {BROADCAST_ROWS_SETTING: "100"}):
            over_limit_plan = plan_of(JOBS["convert_amounts"](spark, sample_bank))
    assert "BroadcastHashJoin" in within_limit_plan
    assert "Broadcast" not in over_limit_plan and "SortMergeJoin" in over_limit_plan


@pytest.mark.parametrize("name", ["client_total_balances", "vip_revaluation_history"])
def test_accounts_are_not_shuffled_by_currency(spark, awkward_bank, plan_of, name):
    with overridden(spark, NO_AUTOMATIC_BROADCAST):
        plan = plan_of(JOBS[name](spark, awkward_bank), "simple")
    assert (
        "BroadcastHashJoin [currency#" in plan
        and "SortMergeJoin [currency#" not in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "account_flow_rank",
        "transfer_network_groups",
        "trace_funds",
        "unusual_transfer_scores",
    ],
)
def test_only_result_checkpoint_is_retained(spark, awkward_bank, name):
    scratch_dir = Location(spark, scratch.new_scratch_path(spark).rpartition("/")[0])
    initial_count = len(scratch_dir.names())
    assert not JOBS[name](spark, awkward_bank).isEmpty()
    assert len(scratch_dir.names()) == initial_count + 1


def test_trace_funds_reads_ledger_once(spark, monkeypatch, awkward_bank):
    input_files = []

    def spy_pin(df, **metrics):
        input_files.extend(df.inputFiles())
        return scratch.pin(df, **metrics)

    monkeypatch.setattr("tellerline.graphs.reach.pin", spy_pin)
    JOBS["trace_funds"](spark, awkward_bank)
    assert sum("bank_transactions" in file for file in input_files) == 1


def test_skew_join_applies_when_joining_to_aggregate(spark, plan_of):
    facts = spark.range(60_000).withColumn("key", F.expr("IF(id % 3 = 0, 0, id)"))
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, NO_AUTOMATIC_BROADCAST | low_skew_thresholds):
        joined = lookup(facts, facts.groupBy("key").count(), "key")
        assert joined.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(joined)


def test_checkpoints_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch.temporary_pins():
        checkpoint = scratch.pin(spark.range(5), total=F.sum("id"))
        assert (checkpoint.rows, checkpoint["total"], checkpoint.frame.count()) == (
            5,
            10,
            5,
        )
    assert not Location(spark, checkpoint.path).exists()
    if shared_folder := spark.conf.get(scratch.SHARED_FOLDER_SETTING, None):
        assert checkpoint.path.startswith(Location(spark, shared_folder).uri)


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
