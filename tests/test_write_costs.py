"""Test the parsing and shuffle costs of writes, rewrites and backups. All data is synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession

from askveil.jobs import curation, recovery
from askveil.jobs.erasure import erase_everywhere
from askveil.jobs.maintenance import import_legacy_tables
from askveil.sources.backups import Backup
from askveil.sources.lake import Lake
from tests.support import clinic
from tests.support.clinic import BASE_TIME, make_raw_row
from tests.support.tables import make_df, collect_sorted_tuples
from tests.support.work import JobMetrics, measured

ROWS, ANSWER_BYTES = 120, 8_000


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return a lake where answers exceed the broadcast threshold but file and form lists do not."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    return Lake(session, str(tmp_path / "lake"))


def responses(spark: SparkSession, path: str, tables: int = 6) -> DataFrame:
    """Create a raw table with random hex answers, so shuffle compression cannot mask their size."""
    rng = random.Random(0)
    answers = ({"name": rng.randbytes(ANSWER_BYTES // 2).hex()} for _ in range(ROWS))
    rows = [
        make_raw_row(
            n, "visit" if n % 7 else "gone", fields, target_table=f"table_{n % tables}"
        )
        for n, fields in enumerate(answers)
    ]
    make_df(spark, rows, "raw_responses").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def raw(lake, tmp_path) -> DataFrame:
    return responses(lake.spark, str(tmp_path / "given"))


def get_json_parsing_plans(metrics: JobMetrics) -> list[str]:
    return [plan for plan in metrics.plans if "from_json" in plan]


def test_import_and_rebuild_each_parse_answers_once_while_writing_target_table(
    lake, raw
):
    lake.registry.replace(clinic.registry(lake.spark))
    with measured(lake.spark) as metrics:
        import_legacy_tables(lake, raw)
        curation.rebuild_curated(lake)
    import_plan, rebuild_plan = get_json_parsing_plans(metrics)
    assert "/raw/_draft-" in import_plan and "/curated/_draft-" in rebuild_plan
    assert lake.raw.read().count() == ROWS
    assert lake.curated.read().count() == raw.filter("form_id = 'visit'").count()


def test_append_stores_rows_missing_from_outline(lake, raw):
    lake.raw.append(
        raw, outline=lake.raw.outline(raw.filter("target_table = 'table_0'"))
    )
    (month,) = {ts[:7] for (ts,) in collect_sorted_tuples(raw.select("submitted_at"))}
    assert lake.raw.periods() == [f"{month}_{month}"]
    assert collect_sorted_tuples(
        lake.raw.read().select("fields_json")
    ) == collect_sorted_tuples(raw.select("fields_json"))


def test_backup_and_pruning_after_rewrite_do_not_shuffle_answers(lake, raw):
    lake.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    lake.spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    small_rows = (
        make_raw_row(n, "visit", {}, target_table="table_0") for n in range(ROWS, 2_000)
    )
    lake.raw.append(raw.union(make_df(lake.spark, small_rows, "raw_responses")))
    backup = Backup(lake.root / "backup")
    pruned_backup = Backup(lake.root / "pruned")
    recovery.back_up(lake, backup, BASE_TIME)
    lake.raw.rewrite(lake.raw.folders(), lambda df: df.filter("form_id = 'visit'"))

    with measured(lake.spark) as metrics:
        snapshot_name = recovery.back_up(lake, backup, BASE_TIME + timedelta(hours=1))
        recovery.prune_backup(
            lake, backup, pruned_backup, BASE_TIME + timedelta(hours=1)
        )
    assert metrics.shuffled_bytes < ROWS * ANSWER_BYTES
    restored_lake = Lake(lake.spark, (lake.root / "restored").path)
    with measured(lake.spark) as metrics:
        recovery.restore(pruned_backup, snapshot_name, restored_lake)
    assert metrics.shuffled_bytes < 3.5 * ROWS * ANSWER_BYTES
    assert collect_sorted_tuples(restored_lake.raw.read()) == collect_sorted_tuples(
        lake.raw.read()
    )


def test_append_repartitions_unclustered_rows_but_restore_skips_shuffle(lake, raw):
    lake.raw.append(raw)
    assert len(lake.raw.read().inputFiles()) == 6
    backup = Backup(lake.root / "backup")
    restored_lake = Lake(lake.spark, (lake.root / "new").path)
    snapshot_name = recovery.back_up(lake, backup, BASE_TIME)
    with measured(lake.spark) as metrics:
        recovery.restore(backup, snapshot_name, restored_lake)
    assert metrics.shuffled_bytes < ROWS * ANSWER_BYTES / 10
    assert len(restored_lake.raw.read().inputFiles()) == 6
    assert collect_sorted_tuples(restored_lake.raw.read()) == collect_sorted_tuples(
        lake.raw.read()
    )


def test_partition_discovery_uses_one_task_per_core_regardless_of_partition_count(
    lake, tmp_path
):
    session = lake.spark
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    session.conf.unset(f"{conf_prefix}.threshold")
    lake.raw.append(responses(session, str(tmp_path / "given"), tables=40))
    with measured(session) as metrics:
        df = lake.raw.read_folders(lake.raw.folders())
    assert metrics.most_tasks == session.sparkContext.defaultParallelism
    assert df.count() == ROWS
    assert session.conf.get(f"{conf_prefix}.parallelism", None) is None

    session.conf.set(f"{conf_prefix}.parallelism", "5")
    lake.raw.read()
    assert session.conf.get(f"{conf_prefix}.parallelism") == "5"


def test_curated_rows_are_parsed_once_on_import_and_not_shuffled_by_erasure(lake, raw):
    curated_df = raw.selectExpr(
        "row_id AS curated_id", "row_id AS raw_row_id", "* EXCEPT (row_id)"
    )
    with measured(lake.spark) as metrics:
        import_legacy_tables(lake, raw, curated_df)
    assert len(get_json_parsing_plans(metrics)) == 1

    expected_rows = collect_sorted_tuples(
        lake.curated.read().filter("form_id = 'visit'")
    )
    with measured(lake.spark) as metrics:
        erase_everywhere(
            lake, clinic.requests(lake.spark, ("erase", {"form_id": "gone"})), BASE_TIME
        )
    assert metrics.shuffled_bytes < ROWS * ANSWER_BYTES / 10
    assert collect_sorted_tuples(lake.curated.read()) == expected_rows
