"""Run a ready-made corpus query over a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from askveil.llm import queries
from askveil.plans.staging import scratch_scope
from askveil.session import build_session

_QUERIES = (
    queries.page_languages,
    queries.near_duplicate_classes,
    queries.secret_findings,
    queries.nearest_embeddings,
    queries.packed_tokens,
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.benchmark_overlap,
    queries.balanced_shards,
    queries.spelling_variants,
    queries.url_verdicts,
    queries.hard_negatives,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, exposing each query as a subcommand and its keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="python -m askveil.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        summary = query.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            query.__name__, help=summary, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--result", help="new folder for the rows; else some are shown"
        )
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]:
            default = parameter.default
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, default=default
            )

    options = vars(parser.parse_args(argv))
    query, data_dir, output_dir = (
        options.pop(name) for name in ("query", "data", "result")
    )
    with scratch_scope():
        result_df = query(
            SparkSession.getActiveSession() or build_session(), data_dir, **options
        )
        if output_dir:
            result_df.write.parquet(output_dir)
        else:
            result_df.show(truncate=60)


if __name__ == "__main__":
    main()
