"""Test queries against their reference SQL, and check their physical plans and scratch folders."""

from pathlib import Path

import duckdb
import pytest

from tellerline.llm import frames, queries
from tellerline.scale import scratch
from tellerline.sources.files import Location
from tests.comparing import assert_same_rows
from tests.llm.corpus import sample_folder


@pytest.mark.parametrize(
    "name",
    ["url_verdicts", "deduplicated_lines", "deduplicated_passages", "exact_duplicates"],
)
def test_query_matches_reference_sql_and_leaves_one_scratch_folder(spark, name):
    connection = duckdb.connect()
    for view in ("documents", "pages"):
        connection.read_parquet(
            str(Path(sample_folder(), f"{view}.parquet"))
        ).create_view(view)
    expected = connection.sql(queries.load_reference_sql(name))

    scratch_root = Location(spark, scratch.new_scratch_path(spark).rpartition("/")[0])
    count_before = len(scratch_root.names())
    result_df = getattr(queries, name)(spark, sample_folder())
    assert len(scratch_root.names()) == count_before + 1
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", ["url_verdicts", "deduplicated_lines", "source_mix"])
def test_plans_have_no_python_execution_or_keyless_joins(spark, monkeypatch, name):
    plans = []

    def record_plan_and_pin(df, *args, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return scratch.pin(df, *args, **metrics)

    monkeypatch.setattr(frames, "pin", record_plan_and_pin)
    frames.stage(getattr(queries, name)(spark, sample_folder()))
    for node in ("Python", "Arrow", "Pandas", "ExistingRDD", "Cartesian", "NestedLoop"):
        assert node not in "".join(plans)
