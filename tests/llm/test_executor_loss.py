"""Test that operator results are unchanged when all executor state is lost at every checkpoint."""

from __future__ import annotations

import pytest

from tests.comparing import values
from tests.test_executor_loss import simulate_executor_loss
from tillworks.llm import queries


@pytest.mark.parametrize("query", [queries.duplicate_documents, queries.source_mix])
def test_query_recovers_from_executor_loss(spark, data_root, monkeypatch, query):
    sf_dir = str(data_root / "sf0.001")
    dataframe_cls = type(spark.range(0))
    expected = values(query(spark, sf_dir))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    assert values(query(spark, sf_dir)) == expected
