"""Query plan scalability on a cluster, and query results with a skewed disaster key."""

import pytest

from stormledger import catalog, workspace
from stormledger.schemas import DECLARATIONS, PROJECTS, SUMMARIES
from tests import odd_rows
from tests.plans import NO_BROADCASTS, final_plan, largest_partition_share, settings
from tests.tables import declaration, summary, write_tables

QUERIES = catalog.queries()


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write source tables, each with enough rows to make a disaster number (or null) a hot key."""
    tables = odd_rows.generate_tables()
    hot_key = odd_rows.HOT_DISASTER
    for i in range(5500):
        timestamp = f"2020-01-01T00:00:00.{i}"
        tables[DECLARATIONS] += [
            declaration(hot_key, declared=timestamp),
            declaration(hot_key),
        ]
        tables[DECLARATIONS] += [declaration(None, declared=timestamp)] * 2
    tables[PROJECTS] += [
        (1, hot_key, None, None, str(n * n % 9973), "Large") for n in range(100_001)
    ]
    tables[SUMMARIES] += [summary(1, i // 2) for i in range(10_000)]
    return write_tables(tmp_path_factory.mktemp("hot"), **tables)


@pytest.mark.parametrize(
    "name", ["model_table", "pa_reconciliation", "train_test_split"]
)
def test_hot_key_rows_are_distributed_across_partitions(spark, hot_dir, name):
    with settings(spark, NO_BROADCASTS):
        assert largest_partition_share(QUERIES[name](spark, hot_dir)) < 0.35


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("feed_pull_scan", 1),
    ],
)
def test_multi_pass_queries_scan_each_table_once(spark, odd_dir, name, scans):
    plan = final_plan(QUERIES[name](spark, odd_dir))
    assert plan.count("FileScan") == scans
    assert not any(operator in plan for operator in ("Cartesian", "NestedLoop"))
    # The only Python UDF reparses feed pages that Spark's JSON parser rejects.
    assert (
        plan.count("Python")
        == plan.count("ArrowEvalPython")
        == (name == "feed_pull_scan")
    )


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_path(spark, "numbers")
