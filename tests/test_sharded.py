"""The blocked path with the item matrix cut into several shards gives the
same answers as its DuckDB statements."""

import pytest
from vinca.operators import blocked
from vinca.plans.model import fit
from vinca.sources.tables import read_table


@pytest.fixture(scope="module")
def model_and_shards(spark, tables_dir):
    model = fit(spark, read_table(spark, tables_dir, "games"))
    shards = blocked.item_shards(model.catalog, model.vocabulary, model.weights,
                                 max_cells=100 * model.vocabulary.count())
    assert len(shards.shards) >= 3
    return model, shards


def test_shard_counts_and_limits(spark, model_and_shards):
    model, _ = model_and_shards
    n_terms = model.vocabulary.count()
    one = blocked.item_shards(model.catalog, model.vocabulary, model.weights)
    assert len(one.shards) == 1 and len(one.shards[0].load().urls) == model.n_items
    many = blocked.item_shards(model.catalog, model.vocabulary, model.weights, max_cells=50 * n_terms)
    assert len(many.shards) == -(-model.n_items // 50)
    assert sorted(p for s in many.shards for p in s.load().pos) == list(range(model.n_items))
    empty = model.catalog.where("false")
    assert blocked.item_shards(empty, model.vocabulary, model.weights) is None


def after_scoring(frame) -> str:
    """The steps of the plan that follow the scoring of blocks."""
    return frame._jdf.queryExecution().executedPlan().toString().split("MapIn")[0]
