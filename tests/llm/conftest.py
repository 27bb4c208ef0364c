"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from cohortflow.sources.datasets import create_small_df
from cohortflow.sources.scratch import materialize_to_parquet
from tests.llm.samples import DOCUMENTS_SCHEMA, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    docs = create_small_df(spark, edge_case_rows(), DOCUMENTS_SCHEMA).repartition(3)
    return materialize_to_parquet(with_clashing_columns(docs), "odd-documents")


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return materialize_to_parquet(
        create_small_df(spark, [], DOCUMENTS_SCHEMA), "no-documents"
    )
