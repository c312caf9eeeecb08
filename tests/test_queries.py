"""Tests that compare each exact-result query with its SQL or pure-Python reference model.

The sample dataset exercises the small-data plans. The edge-case ("awkward") dataset exercises
the scalable plans.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pytest

from askveil import queries
from askveil.queries import sql
from tests.support.awkward import MAIN_FORM_ID, MAIN_FORM_COLUMNS
from tests.support.models import REFERENCE_MODELS
from tests.support.tables import collect_dicts

QUERIES = queries.catalog()
QUERIES["responses_wide"] = partial(
    QUERIES["responses_wide"], form_id=MAIN_FORM_ID, columns=MAIN_FORM_COLUMNS
)
SQL_STATEMENTS = {name: sql.statement(name) for name in sql.names()}
FIXTURES_BY_DATASET = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("large_spark", "awkward_dir"),
}

# These queries have no single exact result or require encryption, so they are tested separately.
APPROXIMATE_QUERIES = {
    "approx_latency_percentiles",
    "approx_subject_counts",
    "classify_new_questions",
    "detect_anomalous_activity",
    "encrypt_fields",
    "learn_phi_from_titles",
    "reidentify_for_follow_up",
    "rotate_encrypted_store",
    "sample_review_records",
}
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def runs(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries in a thread pool, since small inputs leave most cores idle."""

    def run_query(name: str, session, data_dir: str) -> tuple[str, pa.Table, str]:
        result_df = QUERIES[name](session, data_dir)
        return (
            data_dir,
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["setup"])
        for item in request.session.items
        if item.originalname == "test_result"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, dataset): pool.submit(
                run_query,
                name,
                *map(request.getfixturevalue, FIXTURES_BY_DATASET[dataset])
            )
            for name, dataset in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def test_references_and_approximate_queries_match_catalog():
    assert (
        SQL_STATEMENTS.keys() | REFERENCE_MODELS.keys() | APPROXIMATE_QUERIES
        == QUERIES.keys()
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("failed_executions", "logged_at"),
        ("drift_log_search", "logged_at"),
        ("access_log_search", "logged_at"),
        ("unmapped_log_search", "logged_at"),
        ("errors_by_form", "failure_count"),
        ("latency_by_form", "mean_ms"),
    ],
)
def test_results_are_sorted_descending_with_nulls_last(
    spark, awkward_dir, name, column
):
    values = [row[column] for row in collect_dicts(QUERIES[name](spark, awkward_dir))]
    assert len(set(values)) > 1
    assert all(b is None or (a is not None and a >= b) for a, b in pairwise(values))
