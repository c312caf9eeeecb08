"""Command-line interface for manual and scheduled runs. Every job takes its paths as arguments."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from askveil import queries
from askveil.functions.encryption import KeyRing
from askveil.functions.policies import POLICIES
from askveil.jobs import curation, erasure, maintenance, monitoring, recovery, sharing
from askveil.jobs import registry as registry_jobs
from askveil.jobs.containment import contain_exposure
from askveil.jobs.dashboards import Dashboards, publish_dashboards
from askveil.jobs.intake import Intake
from askveil.jobs.migration import migrate_forms
from askveil.jobs.protection import Protection
from askveil.jobs.rotation import rotate_key
from askveil.operators.access import (
    ALLOWED_GROUP,
    get_current_grants,
    parse_role_snapshots,
)
from askveil.operators.registry_files import find_schema_errors
from askveil.operators.retention import RetentionPolicy
from askveil.plans.staging import scratch_scope
from askveil.session import build_session
from askveil.sources.backups import Backup, SnapshotPolicy
from askveil.sources.folders import Location
from askveil.sources.lake import DASHBOARDS, REPORTS, Lake, curated_layer
from askveil.sources.partitions import SUPERSEDED, PartitionedFolder
from askveil.sources.registry_documents import read_uploads, write_documents
from askveil.sources.tables import read_payload_files, read_table, stream_table
from askveil.streaming import monitors
from askveil.streaming.intake import stream_intake
from askveil.streaming.runner import StreamSettings


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)
    )


def _parse_store_period(text: str) -> tuple[str, int]:
    store, _, months = text.partition("=")
    if store not in vars(RetentionPolicy()):
        raise argparse.ArgumentTypeError(f"there is no store {store!r}")
    return store, int(months)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _required_option(description: str) -> dict[str, object]:
    return {"required": True, "help": description}


_OPTIONS = {
    "name": {"help": "the query, as shown by the list command"},
    "--data": _required_option("folder that holds each input table as <name>.parquet"),
    "--result": {
        "help": "new folder for the result as Parquet; without it, some rows are shown"
    },
    "--lake": _required_option("root of the restricted tables"),
    "--curated": {
        "help": "root of the shared, curated layer (default: inside the lake)"
    },
    "--registry": {"help": "form_registry table (default: the lake's newest version)"},
    "--format": {
        "default": "parquet",
        "help": "file format of the inputs: parquet, json or orc",
    },
    "--input": _required_option("the table or files to work on"),
    "--source": _required_option("source_responses table"),
    "--flows": _required_option("deployed_flows table"),
    "--raw": {"help": "raw_responses table of an earlier installation"},
    "--old-curated": {"help": "its curated_responses table"},
    "--old-encrypted": {"help": "its encrypted_answers table"},
    "--old-rejected": {"help": "its rejected_deliveries table"},
    "--shared": _required_option("root of the shared, curated layer"),
    "--track-in": {
        "help": "root of the lake that is to list the output among its copies"
    },
    "--output": _required_option("folder to write to"),
    "--backup": _required_option("folder of the snapshots"),
    "--snapshot": _required_option("name of the snapshot"),
    "--keep-days": {
        "type": int,
        "default": SnapshotPolicy.days,
        "help": "days of all snapshots",
    },
    "--keep-weeks": {
        "type": int,
        "default": SnapshotPolicy.weeks,
        "help": "weeks of weekly ones",
    },
    "--batch": _required_option("name of this run; running a name again adds nothing"),
    "--policy": {
        "choices": POLICIES,
        "help": "default: the lake's, and for a new lake guided",
    },
    "--curate-all": {
        "action": argparse.BooleanOptionalAction,
        "help": "curate forms without PHI",
    },
    "--allow-weaker": {
        "action": "store_true",
        "help": "confirm protecting less than before",
    },
    "--salt-file": {
        "help": "file with a secret to put before every value that is hashed"
    },
    "--keys": {"help": "JSON file that maps each key id to an AES key in hex"},
    "--key-id": {"help": "the key to encrypt under"},
    "--principal": _required_option("id of the admin who asks"),
    "--field": _required_option(
        "the field that tells whether a response needs follow-up"
    ),
    "--answers": _required_option("the answers that do") | {"nargs": "+"},
    "--keep-notes": {
        "action": "store_true",
        "help": "keep departments and owners not uploaded",
    },
    "--checkpoint": _required_option("shared folder for the stream's progress"),
    "--interval": {"help": "such as '30 seconds'; without it, catch up and stop"},
    "--allowed-group": {
        "default": ALLOWED_GROUP,
        "help": "the group that may hold any role",
    },
    "--allowed-group-id": {
        "help": "that group's id, to rule out others of the same name"
    },
    "--as-of": {"type": _parse_utc_time, "help": "ISO time to treat as the present"},
    "--months": {
        "type": int,
        "help": "months of every store (default: as last time, or 84)",
    },
    "--period": {
        "type": _parse_store_period,
        "nargs": "+",
        "help": "months of one store, as curated=36",
    },
    "--forms": _required_option("form_snapshots table"),
    "--steps": {
        "type": int,
        "help": "stop after this many steps; run it again to resume",
    },
    "--slide": {
        "type": _parse_seconds,
        "help": "seconds between window starts (default: back to back)",
    },
    "--confirm": {
        "action": "store_true",
        "help": "confirm that every form is to be unregistered",
    },
}
_LAKE_OPTIONS = ("--lake", "--curated")
_INPUT_OPTIONS = ("--input", "--format")
_CURATION_OPTIONS = (
    "--registry",
    "--policy",
    "--curate-all",
    "--salt-file",
    "--allow-weaker",
)
_KEY_OPTIONS = ("--keys", "--key-id")
_INTAKE_OPTIONS = (*_CURATION_OPTIONS, *_KEY_OPTIONS)
_RETENTION_OPTIONS = ("--as-of", "--months", "--period")
_RESTORE_OPTIONS = ("--backup", "--snapshot", "--salt-file", *_KEY_OPTIONS)
_STREAM_OPTIONS = ("--checkpoint", "--interval")


@dataclass(frozen=True)
class _CommandContext:
    """Parsed command arguments and the common resources built from them."""

    args: argparse.Namespace

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    def read(self, table: str, path: str | None = None) -> DataFrame:
        return read_table(self.spark, table, path or self.args.input, self.args.format)

    def stream(self, table: str) -> DataFrame:
        return stream_table(self.spark, table, self.args.input, self.args.format)

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.args.lake, self.args.curated)

    @property
    def registry(self) -> DataFrame:
        path = self.args.registry
        return (
            self.read("form_registry", path) if path else self.lake.published_registry()
        )

    @property
    def intake(self) -> Intake:
        registry_override = self.registry if self.args.registry else None
        return Intake(self.lake, registry_override, self.protection)

    @property
    def protection(self) -> Protection:
        get_arg = vars(self.args).get
        salt = (
            get_arg("salt_file")
            and Location(self.spark, get_arg("salt_file")).read_text().strip()
        )
        return Protection(
            POLICIES.get(get_arg("policy")),
            get_arg("curate_all"),
            salt,
            self.keys if get_arg("keys") else None,
            get_arg("key_id"),
            get_arg("allow_weaker", False),
        )

    @property
    def keys(self) -> KeyRing:
        if not (self.args.keys and vars(self.args).get("key_id", True)):
            raise SystemExit("this needs --keys and, to encrypt, --key-id")
        hex_keys = json.loads(Location(self.spark, self.args.keys).read_text())
        return KeyRing(
            self.spark, {key_id: bytes.fromhex(key) for key_id, key in hex_keys.items()}
        )

    @property
    def backup(self) -> Backup:
        return Backup(Location(self.spark, self.args.backup))

    def retention(self, saved_policy: RetentionPolicy) -> RetentionPolicy:
        months = self.args.months
        policy = saved_policy if months is None else RetentionPolicy.uniform(months)
        return replace(policy, **dict(self.args.period or ()))

    @property
    def now(self) -> datetime:
        return self.args.as_of or datetime.now(UTC)


_Command = Callable[[_CommandContext], None]
_COMMANDS: dict[str, tuple[_Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[_Command], _Command]:
    def register(handler: _Command) -> _Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _print_superseded(*tables: PartitionedFolder) -> None:
    # Skip drafts because another job may still be writing them.
    for location in (table.location / SUPERSEDED for table in tables):
        if location.exists():
            print(location.path)


def _get_shared_tables(lake: Lake) -> list[PartitionedFolder]:
    return [lake.curated, *map(Dashboards, lake.copies(DASHBOARDS))]


def _print_findings(findings: DataFrame) -> None:
    for finding, count in sorted(findings.groupBy("finding").count().collect()):
        print(f"{finding}: {count}")


@_command("list")
def _list_queries(_: _CommandContext) -> None:
    """List the built-in queries."""
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in queries.catalog().items()
    }
    print("\n".join(f"{name:28}{summary}" for name, summary in summaries.items()))


@_command("query", "name", "--data", "--as-of", "--result")
def _run_query(run: _CommandContext) -> None:
    """Run a built-in query against a directory of input tables."""
    query = queries.catalog().get(run.args.name)
    if query is None:
        raise SystemExit(
            f"unknown query {run.args.name!r}; the list command shows them all"
        )
    use_as_of = run.args.as_of and "as_of" in inspect.signature(query).parameters
    result = query(
        run.spark, run.args.data, **({"as_of": run.args.as_of} if use_as_of else {})
    )
    if run.args.result:
        result.write.parquet(run.args.result)
    else:
        result.show(truncate=60)


@_command(
    "adopt",
    *_LAKE_OPTIONS,
    *_INPUT_OPTIONS,
    "--raw",
    "--old-curated",
    "--old-encrypted",
    "--old-rejected",
)
def _import_tables(run: _CommandContext) -> None:
    """Initialize a lake from an existing form_registry table and optional legacy tables."""
    run.lake.registry.replace(run.read("form_registry"), maintenance.IMPORTED)
    paths = {
        "raw_responses": run.args.raw,
        "curated_responses": run.args.old_curated,
        "encrypted_answers": run.args.old_encrypted,
        "rejected_deliveries": run.args.old_rejected,
    }
    if run.args.raw:
        maintenance.import_legacy_tables(
            run.lake, *(p and run.read(t, p) for t, p in paths.items())
        )
    elif any(paths.values()):
        raise SystemExit("the other stores can be adopted only together with --raw")


@_command("process", *_LAKE_OPTIONS, *_INPUT_OPTIONS, *_INTAKE_OPTIONS, "--batch")
def _process(run: _CommandContext) -> None:
    """Validate and ingest a batch of deliveries."""
    run.intake.process_deliveries(run.read("deliveries"), run.args.batch)


@_command("process-files", *_LAKE_OPTIONS, *_INPUT_OPTIONS, *_INTAKE_OPTIONS, "--batch")
def _process_files(run: _CommandContext) -> None:
    """Validate and ingest JSON files containing one payload each."""
    run.intake.process_files(
        read_payload_files(run.spark, run.args.input), run.args.batch
    )


@_command("stream", *_LAKE_OPTIONS, *_INPUT_OPTIONS, *_INTAKE_OPTIONS, *_STREAM_OPTIONS)
def _stream(run: _CommandContext) -> None:
    """Validate and ingest deliveries from a file stream."""
    settings = StreamSettings(run.args.checkpoint, run.args.interval)
    stream_intake(run.intake, run.stream("deliveries"), settings).awaitTermination()


@_command(
    "notices", *_LAKE_OPTIONS, *_INPUT_OPTIONS, *_INTAKE_OPTIONS, "--source", "--batch"
)
def _process_notifications(run: _CommandContext) -> None:
    """Fetch and ingest the responses referenced by webhook notifications."""
    source = run.read("source_responses", run.args.source)
    run.intake.process_notices(run.read("webhook_notices"), source, run.args.batch)


@_command("backfill", *_LAKE_OPTIONS, *_INPUT_OPTIONS, *_INTAKE_OPTIONS, "--batch")
def _backfill(run: _CommandContext) -> None:
    """Backfill source responses that are missing from the raw layer."""
    run.intake.backfill(run.read("source_responses"), run.args.batch)


@_command("replay", *_LAKE_OPTIONS, *_INTAKE_OPTIONS, "--format", "--batch")
def _replay(run: _CommandContext) -> None:
    """Reprocess rejected responses."""
    run.intake.replay_rejected(run.args.batch)


@_command("apply-requests", *_LAKE_OPTIONS, *_INPUT_OPTIONS)
def _apply_requests(run: _CommandContext) -> None:
    """Apply pending admin requests."""
    registry_jobs.apply_new_requests(run.lake, run.read("admin_requests"))


@_command("merge-files", *_LAKE_OPTIONS, *_INPUT_OPTIONS, "--batch", "--keep-notes")
def _merge_files(run: _CommandContext) -> None:
    """Upsert documents from a registry_files table into the registry."""
    files, lake = run.read("registry_files"), run.lake
    registry, args = lake.registry.read(), run.args
    registry_jobs.merge_files(lake, registry, files, args.batch, args.keep_notes)


@_command("upload-registry", *_LAKE_OPTIONS, "--input", "--batch", "--keep-notes")
def _upload_registry(run: _CommandContext) -> None:
    """Upsert registry JSON from a file or directory and show any schema errors."""
    files = read_uploads(run.spark, run.args.input)
    lake = run.lake
    registry, args = lake.registry.read(), run.args
    registry_jobs.merge_files(lake, registry, files, args.batch, args.keep_notes)
    find_schema_errors(files).show(truncate=False)
    if (
        rejected_count := lake.report("refused_files")
        .read_batch(run.args.batch)
        .count()
    ):
        raise SystemExit(f"{rejected_count} file(s) could not be used")


@_command("export-registry", *_LAKE_OPTIONS, "--output")
def _export_registry(run: _CommandContext) -> None:
    """Export the registry as JSON documents."""
    write_documents(run.lake.published_registry(), run.args.output)


@_command("purge", *_LAKE_OPTIONS, "--flows", "--format", "--batch", "--confirm")
def _purge(run: _CommandContext) -> None:
    """Unregister every form without deleting stored responses."""
    lake, args = run.lake, run.args
    registry = lake.published_registry()
    flows = run.read("deployed_flows", args.flows)
    registry_jobs.purge_registry(
        lake, registry, flows, lake.raw.read(), args.batch, confirmed=args.confirm
    )


@_command("check-schemas", *_LAKE_OPTIONS, *_INPUT_OPTIONS, "--registry", "--batch")
def _check_schemas(run: _CommandContext) -> None:
    """Compare form snapshots with the registry to detect schema drift."""
    snapshots = run.read("form_snapshots")
    changed_count = monitoring.check_schemas(
        run.lake, snapshots, run.registry, run.args.batch
    )
    print(f"{changed_count} form(s) have changes")


@_command("open-drift", *_LAKE_OPTIONS, *_INPUT_OPTIONS, "--registry")
def _show_open_drift(run: _CommandContext) -> None:
    """Show schema drift awaiting admin action and alert on new changes."""
    monitoring.track_open_drift(run.lake, run.read("form_snapshots"), run.registry)
    run.lake.report("open_drift").read().show(truncate=60)


@_command(
    "audit-access",
    *_LAKE_OPTIONS,
    *_INPUT_OPTIONS,
    "--batch",
    "--allowed-group",
    "--allowed-group-id",
)
def _audit_access(run: _CommandContext) -> None:
    """Audit role snapshots for unauthorized privileged roles."""
    args = run.args
    snapshots = run.read("role_snapshots")
    monitoring.audit_access(
        run.lake, snapshots, args.batch, args.allowed_group, args.allowed_group_id
    )


@_command("watch-health", *_LAKE_OPTIONS, *_INPUT_OPTIONS, *_STREAM_OPTIONS, "--slide")
def _watch_health(run: _CommandContext) -> None:
    """Update windowed alerts and inactivity periods from the app_requests file stream."""
    window_alerts_job = partial(monitors.stream_window_alerts, slide=run.args.slide)
    jobs = {"windows": window_alerts_job, "silences": monitors.stream_silences}
    streams = run.spark.streams
    streams.resetTerminated()
    active_queries = [
        job(
            run.lake,
            run.stream("app_requests"),
            StreamSettings(f"{run.args.checkpoint}/{name}", run.args.interval),
        )
        for name, job in jobs.items()
    ]
    streams.awaitAnyTermination()
    for query in active_queries:
        query.awaitTermination()


@_command("watch-counts", *_LAKE_OPTIONS, *_STREAM_OPTIONS)
def _watch_counts(run: _CommandContext) -> None:
    """Update daily response counts per form as rows are appended to the raw layer."""
    lake = run.lake
    settings = StreamSettings(run.args.checkpoint, run.args.interval)
    monitors.stream_daily_counts(
        lake, lake.raw.stream_appends(), settings
    ).awaitTermination()


@_command("rebuild-curated", *_LAKE_OPTIONS, *_CURATION_OPTIONS, "--format")
def _rebuild_curated(run: _CommandContext) -> None:
    """Rebuild the curated layer with the current rules and print paths that are safe to delete."""
    curation.rebuild_curated(run.lake, None, run.registry, run.protection)
    _print_superseded(*_get_shared_tables(run.lake))


@_command(
    "migrate",
    *_LAKE_OPTIONS,
    *_INPUT_OPTIONS,
    "--forms",
    "--batch",
    "--salt-file",
    *_KEY_OPTIONS,
)
def _migrate(run: _CommandContext) -> None:
    """Apply edits from admin_requests and renames from the live forms to all shared data."""
    requests = run.read("admin_requests")
    snapshots = run.read("form_snapshots", run.args.forms)
    _print_findings(
        migrate_forms(run.lake, requests, snapshots, run.args.batch, run.protection)
    )


@_command("contain", *_LAKE_OPTIONS, *_INPUT_OPTIONS)
def _contain_exposure(run: _CommandContext) -> None:
    """Remove curated records that expose PHI, using role_snapshots to identify who had access."""
    grants = get_current_grants(parse_role_snapshots(run.read("role_snapshots")))
    print(f"{contain_exposure(run.lake, grants).count()} respondent(s) to notify")
    _print_superseded(*_get_shared_tables(run.lake))


@_command("encrypt", *_LAKE_OPTIONS, *_KEY_OPTIONS, "--salt-file")
def _encrypt(run: _CommandContext) -> None:
    """Rebuild the encrypted store from the raw layer and print paths that are safe to delete."""
    lake = run.lake
    protection = replace(run.protection, keys=run.keys)
    curation.rebuild_encrypted(lake, None, None, protection)
    _print_superseded(lake.encrypted)


@_command("rotate-key", *_LAKE_OPTIONS, *_KEY_OPTIONS, "--steps")
def _rotate_key(run: _CommandContext) -> None:
    """Re-encrypt answers with a new key and print paths that are safe to delete."""
    lake, args = run.lake, run.args
    if not rotate_key(
        lake.encrypted, run.keys, args.key_id, lake.unopened, most_steps=args.steps
    ):
        print("not finished; run it again", file=sys.stderr)
    elif count := lake.unopened.read().count():
        print(
            f"{count} cannot be opened; see {lake.unopened.location.path}",
            file=sys.stderr,
        )
    _print_superseded(lake.encrypted)


@_command(
    "reidentify",
    *_LAKE_OPTIONS,
    *_INPUT_OPTIONS,
    "--keys",
    "--principal",
    "--field",
    "--answers",
)
def _reidentify(run: _CommandContext) -> None:
    """Decrypt and print answers that need follow-up for an admin authorized by role_snapshots."""
    lake, args = run.lake, run.args
    grants = get_current_grants(parse_role_snapshots(run.read("role_snapshots")))
    tables = (lake.encrypted.read(), lake.curated.read())
    condition = {args.field: args.answers}
    decrypted = sharing.reidentify(
        lake, *tables, grants, args.principal, condition, run.keys
    )
    result = decrypted.select(
        "form_id", "row_id", "field_name", "outcome", "clear_value"
    )
    for answer in result.toLocalIterator():
        print(json.dumps(answer.asDict(), ensure_ascii=False))


@_command("publish-dashboards", *_LAKE_OPTIONS, "--output")
def _publish_dashboards(run: _CommandContext) -> None:
    """Refresh the wide dashboard table for each target table from the curated layer."""
    _print_superseded(
        publish_dashboards(run.lake, Location(run.spark, run.args.output))
    )


@_command("report", "--shared", "--output", "--track-in")
def _write_report(run: _CommandContext) -> None:
    """Write counts, breakdowns, ratings and a CSV export using only the curated layer."""
    output = Location(run.spark, run.args.output)
    if run.args.track_in:
        Lake(run.spark, run.args.track_in).remember_copy(REPORTS, output)
    sharing.publish_reports(
        curated_layer(Location(run.spark, run.args.shared)).read(), output
    )


@_command("audit-shared", *_LAKE_OPTIONS, "--salt-file", "--batch")
def _audit_shared(run: _CommandContext) -> None:
    """Audit the stored curated layer against the raw layer and count the findings by type."""
    _print_findings(sharing.audit_lake(run.lake, run.args.batch, run.protection))


@_command("retention", *_LAKE_OPTIONS, *_INPUT_OPTIONS, *_RETENTION_OPTIONS)
def _apply_retention(run: _CommandContext) -> None:
    """Apply the retention policy and erasure requests, then print paths that are safe to delete."""
    lake = run.lake
    policy = run.retention(run.lake.retention_policy())
    erasure.erase_everywhere(lake, run.read("admin_requests"), run.now, policy)
    _print_superseded(*lake.stores.values(), *map(Dashboards, lake.copies(DASHBOARDS)))


@_command("lingering", *_LAKE_OPTIONS)
def _list_residual_data(run: _CommandContext) -> None:
    """List superseded paths, snapshots, samples and reports that still contain deleted rows."""
    for kind, path, row_count in erasure.lingering_copies(run.lake).collect():
        print(f"{kind}\t{'?' if row_count is None else row_count}\t{path}")


@_command("snapshot", *_LAKE_OPTIONS, "--backup", "--as-of")
def _create_snapshot(run: _CommandContext) -> None:
    """Create an incremental backup snapshot and print its name."""
    print(recovery.back_up(run.lake, run.backup, run.now))


@_command("snapshots", "--backup")
def _list_snapshots(run: _CommandContext) -> None:
    """List the snapshots that can be restored, oldest first."""
    for name in run.backup.names():
        print(name)


@_command(
    "prune-backup",
    *_LAKE_OPTIONS,
    "--backup",
    "--output",
    "--keep-days",
    "--keep-weeks",
    "--as-of",
)
def _prune_backup(run: _CommandContext) -> None:
    """Copy a backup, excluding expired snapshots and erased rows, and list retained snapshots."""
    policy = SnapshotPolicy(run.args.keep_days, run.args.keep_weeks)
    target = Backup(Location(run.spark, run.args.output))
    print(
        *recovery.prune_backup(run.lake, run.backup, target, run.now, policy), sep="\n"
    )


@_command("restore", *_LAKE_OPTIONS, *_RESTORE_OPTIONS)
def _restore(run: _CommandContext) -> None:
    """Restore a snapshot to an empty lake, applying later erasures, so ingestion can resume."""
    recovery.restore_service(run.backup, run.args.snapshot, run.lake, run.protection)


@_command(
    "recover",
    *_LAKE_OPTIONS,
    *_INPUT_OPTIONS,
    *_RESTORE_OPTIONS,
    *_RETENTION_OPTIONS,
    "--source",
)
def _recover(run: _CommandContext) -> None:
    """Recover a lake from a snapshot, the source responses and an admin_requests table."""
    name = run.args.snapshot
    requests = run.read("admin_requests")
    source = run.read("source_responses", run.args.source)
    policy = run.retention(run.backup.settings(name).retention_policy())
    recovery.recover(
        run.backup, name, run.lake, source, requests, run.now, policy, run.protection
    )


@_command("compact", *_LAKE_OPTIONS)
def _compact(run: _CommandContext) -> None:
    """Compact small streaming batches and print paths that are safe to delete."""
    lake = run.lake
    for table in (*lake.stores.values(), lake.warnings):
        maintenance.compact(table)
    # Ingestion reads the outcomes table, so hold the lock while compacting it.
    with lake.turn():
        maintenance.compact(lake.outcomes)
    _print_superseded(*lake.stores.values(), lake.outcomes, lake.warnings)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="askveil", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    with scratch_scope():
        args.function(_CommandContext(args))
