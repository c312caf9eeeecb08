"""Tests for the CLI commands, in the order a deployment would run them, using synthetic data."""

import json
import shutil

import pytest

from askveil import cli
from askveil.sources.lake import Lake
from askveil.streaming.monitors import get_current_alerts, get_current_counts
from tests.support import clinic
from tests.support.clinic import BASE_TIME, entry, payload
from tests.support.tables import collect_sorted_tuples, write_tables


@pytest.fixture
def data(spark, tmp_path) -> str:
    requests = [("activate", "pending"), ("erase", "visit")]
    admin = {"principal": {"id": "boss", "displayName": "Operators"}, "role": "Admin"}
    return write_tables(
        tmp_path / "data",
        form_registry=[
            entry("visit", entry_no=1),
            entry("pending", "pending_review", entry_no=2),
        ],
        raw_responses=[clinic.make_raw_row(1, "visit", {"name": "Ann"})],
        deliveries=[
            (1, BASE_TIME, payload("pending", q1="Bo")),
            (2, BASE_TIME, payload("visit")),
        ],
        admin_requests=[
            (n, BASE_TIME, k, json.dumps({"form_id": f}))
            for n, (k, f) in enumerate(requests)
        ],
        source_responses=[
            ("visit", n, BASE_TIME, f'{{"responseId":"{n}","q1":"Cy"}}') for n in "123"
        ],
        webhook_notices=[
            (1, "visit", BASE_TIME, [{"resource_data": {"response_id": "2"}}])
        ],
        form_snapshots=[(1, "visit", BASE_TIME, 404, None, None)],
        role_snapshots=[
            (1, "ws", None, None, BASE_TIME, 200, json.dumps({"value": [admin]}))
        ],
        app_requests=[{"logged_at": BASE_TIME, "success": False}],
    )


@pytest.fixture
def run(data, lake, capsys):
    """Import the test tables into the lake and return a command runner that captures stdout."""

    def run_command(
        name: str, *flags: str, table: str | None = None, **options: object
    ) -> str:
        options |= {"lake": lake.root.path, "curated": lake.curated.location.path}
        options |= {"input": f"{data}/{table}.*"} if table else {}
        cli.main(
            [
                name,
                *flags,
                *(f"--{k.replace('_', '-')}={v}" for k, v in options.items()),
            ]
        )
        return capsys.readouterr().out

    run_command("adopt", table="form_registry", raw=f"{data}/raw_responses.parquet")
    return run_command


def test_ingests_responses_then_erases_them_from_all_stores(run, lake, tmp_path):
    run("watch-counts", checkpoint=tmp_path / "counts")
    run("process", table="deliveries", batch="posted")
    run("stream", table="deliveries", checkpoint=tmp_path / "checkpoint")
    run("apply-requests", table="admin_requests")
    run("replay", batch="replayed")
    run("backfill", table="source_responses", batch="backfilled")
    run("compact")
    assert [table.read().count() for table in lake.stores.values()] == [4, 3, 2, 0, 0]
    run("watch-counts", checkpoint=tmp_path / "counts")
    counts_df = get_current_counts(lake).select("form_id", "responses")
    assert collect_sorted_tuples(counts_df) == [("visit", 3)]

    superseded_paths = run(
        "retention", table="admin_requests", as_of="2026-04-01"
    ).splitlines()
    for table in (lake.raw, lake.curated, lake.rejected):
        assert collect_sorted_tuples(table.read().select("form_id")) == [("pending",)]
        assert any(path.startswith(table.location.path) for path in superseded_paths)
    assert {line.split("\t")[2] for line in run("lingering").splitlines()} == set(
        superseded_paths
    )
    for path in superseded_paths:
        shutil.rmtree(path)
    assert run("lingering") == ""
    assert [table.read().count() for table in lake.stores.values()] == [1, 1, 1, 0, 0]


def test_scheduled_checks(run, lake, data, tmp_path):
    assert (
        run("check-schemas", table="form_snapshots", batch="b")
        == "1 form(s) have changes\n"
    )
    run("audit-access", table="role_snapshots", batch="b", allowed_group="Operators")
    run("watch-health", table="app_requests", checkpoint=tmp_path / "checkpoint")
    run(
        "notices",
        table="webhook_notices",
        source=f"{data}/source_responses.parquet",
        batch="b",
    )
    for _ in range(2):
        assert "entire form deleted" in run("open-drift", table="form_snapshots")
    for report in (
        "drift_alerts",
        "open_drift",
        "open_drift_alerts",
        "access_log",
        "form_pauses",
    ):
        assert lake.report(report).read().count() == 1
    assert get_current_alerts(lake).count() == 1
    assert lake.raw.read().count() == 2


def test_export_backup_and_purge(spark, run, lake, data, tmp_path):
    run("rebuild-curated", policy="fail-closed")
    run("publish-dashboards", output=tmp_path / "dashboards")
    run("merge-files", table="registry_files", batch="merge")
    run("export-registry", output=tmp_path / "documents")
    assert list(tmp_path.glob("dashboards/layout=*/_part=visits/*.parquet"))
    assert list(tmp_path.glob("documents/*/*.json"))

    assert run("audit-shared", batch="audit") == ""
    cli.main(
        [
            "report",
            f"--shared={lake.curated.location.path}",
            f"--output={tmp_path}/report",
        ]
    )
    shares_df = spark.read.parquet(f"{tmp_path}/report/answer_shares")
    assert collect_sorted_tuples(shares_df) == [("visit", "name", "[REDACTED]", 1, 1.0)]

    snapshot = run("snapshot", backup=tmp_path / "backup").strip()
    restored_path = str(tmp_path / "restored")
    cli.main(
        [
            "restore",
            f"--lake={restored_path}",
            f"--backup={tmp_path}/backup",
            f"--snapshot={snapshot}",
        ]
    )
    assert collect_sorted_tuples(
        Lake(spark, restored_path).raw.read()
    ) == collect_sorted_tuples(lake.raw.read())

    input_args = [
        f"--input={data}/admin_requests.parquet",
        f"--source={data}/source_responses.parquet",
    ]
    backup_args = [f"--backup={tmp_path}/backup", f"--snapshot={snapshot}"]
    cli.main(["recover", f"--lake={tmp_path}/recovered", *input_args, *backup_args])
    recovered = Lake(spark, str(tmp_path / "recovered"))
    assert (recovered.registry.read().count(), recovered.raw.read().count()) == (2, 0)
    assert recovered.protection.read() == lake.protection.read()

    run("purge", "--confirm", flows=f"{data}/deployed_flows.parquet", batch="purge")
    assert lake.registry.read().count() == 0


def test_uploads_manual_registry_and_processes_raw_payload_files(run, lake, tmp_path):
    birth_date_rule = {
        "question_id": "q1",
        "field_name": "born",
        "sensitivity": "quasi_identifier",
        "de_identification": {"method": "generalize", "granularity": "year"},
    }
    form = {
        "form_id": "new",
        "form_name": "New",
        "target_table": "new",
        "fields": [birth_date_rule],
    }
    (tmp_path / "registry.json").write_text(json.dumps({"forms": [form]}, indent=2))
    (tmp_path / "payload.json").write_text(payload("new", q1="1990-03-15"))
    stdout = run("upload-registry", input=tmp_path / "registry.json", batch="upload")
    assert "/forms/0/status" in stdout
    for batch_id in ("first", "again"):
        payload_path = tmp_path / "payload.json"
        run(
            "process-files",
            "--curate-all",
            input=payload_path,
            policy="guided",
            batch=batch_id,
        )
    assert collect_sorted_tuples(lake.curated.read().select("fields.value")) == [
        (["1990"],)
    ]


def test_encryption_and_key_rotation(spark, run, lake, tmp_path):
    keys_path = tmp_path / "keys.json"
    keys_path.write_text(json.dumps({"old": "00" * 16, "new": "11" * 16}))  # Dummy keys
    rules = [clinic.VISIT_RULES[0] | {"deid_method": "encrypt"}]
    lake.registry.replace(clinic.registry(spark, entry("visit", rules=rules)))
    run("encrypt", keys=keys_path, key_id="old")
    assert run("rotate-key", keys=keys_path, key_id="new").endswith("_superseded\n")
    assert collect_sorted_tuples(lake.encrypted.read().select("row_id", "key_id")) == [
        ("1", "new")
    ]
    options = {
        "table": "role_snapshots",
        "keys": keys_path,
        "field": "name",
        "answers": "[REDACTED]",
    }
    run("rebuild-curated")
    assert (
        json.loads(run("reidentify", principal="boss", **options))["clear_value"]
        == "Ann"
    )


def test_migration_containment_and_per_store_retention(
    run, lake, data, tmp_path, capsys
):
    run("rebuild-curated", policy="standard")
    assert run("contain", table="role_snapshots").startswith(
        "1 respondent(s) to notify\n"
    )
    forms_path = f"{data}/form_snapshots.parquet"
    assert (
        run("migrate", table="admin_requests", forms=forms_path, batch="m")
        == "clear_address: 1\n"
    )
    run("retention", table="admin_requests", months=120, period="curated=36")
    assert (lake.retention_policy().raw, lake.retention_policy().curated) == (120, 36)
    snapshot_output = run("snapshot", backup=tmp_path / "backup")
    cli.main(["snapshots", f"--backup={tmp_path}/backup"])
    assert capsys.readouterr().out == snapshot_output
    assert (
        run("prune-backup", backup=tmp_path / "backup", output=tmp_path / "pruned")
        == snapshot_output
    )


def test_queries_can_be_listed_and_saved(spark, data, tmp_path, capsys):
    cli.main(["list"])
    assert "silent_forms" in capsys.readouterr().out
    result_path = str(tmp_path / "result")
    options = [f"--data={data}", "--as-of=2026-03-03", f"--result={result_path}"]
    cli.main(["query", "errors_by_form", *options])
    assert collect_sorted_tuples(spark.read.parquet(result_path)) == [
        ("", 1, BASE_TIME)
    ]
    with pytest.raises(SystemExit, match="unknown query"):
        cli.main(["query", "nothing", f"--data={data}"])
