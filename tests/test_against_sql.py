"""Check every query against its documented schema and, where available, its reference SQL."""

import re
from pathlib import Path

import pytest

from eventlens.catalogue import QUERIES, plain_sql
from tests.support import assert_matches_sql

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


def documented_columns(query_name: str) -> list[tuple]:
    columns_text = re.search(
        rf"### {query_name}\n[^#]*Columns: ([^#]*)", QUERY_DOCS_PATH.read_text()
    )[1]
    return [
        tuple(column.split()) for column in columns_text.replace("`", "").split(",")
    ]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("name", list(filter(plain_sql, QUERIES)))
def test_query_matches_reference_sql(spark, datasets, name, dataset):
    data_dir = datasets[dataset]
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.dtypes == documented_columns(name)
    assert_matches_sql(result_df, data_dir, plain_sql(name))


@pytest.mark.parametrize("name", [name for name in QUERIES if not plain_sql(name)])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, datasets, name
):
    populated_df, empty_df = (
        QUERIES[name](spark, datasets[dataset]) for dataset in ("sf0.001", "empty")
    )
    assert populated_df.collect()
    assert empty_df.dtypes == populated_df.dtypes == documented_columns(name)
    assert empty_df.collect() == []
