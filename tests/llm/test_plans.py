"""Tests for the predefined plans, run against the sample documents."""

import duckdb
import pytest

from stationflow.llm import plans, plans_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.exact_dedup, plans_sql.EXACT_DEDUP),
        (plans.near_dedup, plans_sql.NEAR_DEDUP),
        (plans.quality_rules, plans_sql.QUALITY_COUNTS),
    ],
    ids=["exact_dedup", "near_dedup", "quality_rules"],
)
def test_plan_matches_reference_sql(spark, data_root, plan, statement):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(
        plan(spark, str(data_dir)).select(*expected.column_names), expected
    )


@pytest.mark.parametrize(
    "plan", [plans.passage_dedup, plans.fuzzy_line_dedup, plans.source_mix]
)
def test_plan_returns_one_row_per_document(spark, data_root, plan):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        plan(spark, data_dir).select("doc_id"),
        plans.read(spark, data_dir).select("doc_id"),
    )
