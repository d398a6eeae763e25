"""Check plans against their reference SQL on sample and edge-case datasets, and test them on empty input."""

import importlib
import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from stationflow.plans import live
from stationflow.plans.catalog import PLANS
from tests.odd_fleet import EdgeCaseFleet, write_tables
from tests.support import assert_same_rows, run_sql

DATASET_PLAN_CASES = [(data, name) for data in ("sample", "odd") for name in PLANS]
# Also run the live jobs on a second edge-case fleet that is split into more loads.
DATASET_PLAN_CASES += [
    ("recut", name) for name, plan in PLANS.items() if plan.__module__ == live.__name__
]


def statement(plan_name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{PLANS[plan_name].__module__}_sql"),
        plan_name.upper(),
        None,
    )


def normalize_json_bodies(table: pa.Table) -> pa.Table:
    """Reserialize JSON bodies so equivalent numbers (4.0E-4 and 0.0004) compare equal, preserving key order."""
    if "body" not in table.schema.names:
        return table
    bodies = [json.dumps(json.loads(body)) for body in table["body"].to_pylist()]
    return table.set_column(
        table.schema.get_field_index("body"), "body", pa.array(bodies)
    )


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    datasets = {
        "odd": EdgeCaseFleet(seed=1).tables(),
        "recut": EdgeCaseFleet(seed=2).tables(),
        "empty": {},
    }
    paths = {
        name: write_tables(tmp_path_factory.mktemp(name), tables)
        for name, tables in datasets.items()
    }
    return paths | {"sample": data_root / "sf0.01"}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield result futures for this module's selected tests, keyed by dataset and plan name.

    Plans run concurrently because a single small plan leaves most cores idle.
    """

    def run_plan(data: str, name: str) -> pa.Table:
        return PLANS[name](
            spark, str(folders[data]), **({"loads": 4} if data == "recut" else {})
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), DATASET_PLAN_CASES)
def test_plan_matches_reference_sql(runs, folders, data, name):
    actual = runs[data, name].result()
    assert actual.num_rows > 0
    if sql := statement(name):
        assert_same_rows(
            normalize_json_bodies(actual),
            normalize_json_bodies(run_sql(folders[data], sql)),
        )


@pytest.mark.parametrize(("data", "name"), [("empty", name) for name in PLANS])
def test_plan_returns_no_rows_for_empty_input(runs, data, name):
    assert runs[data, name].result().num_rows == 0
