"""The forest grown by the cluster: it learns, and its probabilities are those of its own bootstrap samples."""

from __future__ import annotations

import numpy as np
import pytest

from forecourt.operators import forest, models


def made_up_rows(spark, n=3000):
    """Rows whose label follows from two of the features, but for one in fifty."""
    x = np.random.default_rng(3).random((n, 7)) * 100
    label = ((x[:, 0] > 60) & (x[:, 3] < 40)) ^ (np.arange(n) % 50 == 0)
    rows = spark.createDataFrame([(i, f, int(y)) for i, (f, y) in enumerate(zip(x.tolist(), label, strict=True))],
                                 "txn_id long, features array<double>, is_fraud int")
    return rows.coalesce(1), x, label


@pytest.mark.parametrize("in_one_task", [10_000, 400])
def test_probabilities_are_fraud_shares_of_the_leaves(spark, monkeypatch, in_one_task):
    monkeypatch.setattr(forest, "GROUP_ROWS", in_one_task)
    rows, x, label = made_up_rows(spark)
    model = models.fit_forest(rows, trees=4)
    codes, want = forest.binned(list(x.T), model.cuts), np.zeros(len(x))
    for tree in model.trees.collect():
        at = forest.descend(np.frombuffer(tree["nodes"], np.int64), codes)
        draws = forest.sampled(0, codes, 42, tree["tree"])
        assert len(np.unique(at)) > 20
        with np.errstate(invalid="ignore"):
            want += (np.bincount(at, draws * label) / np.bincount(at, draws))[at] / 4
    got = {r["txn_id"]: r["probability"] for r in models.predict(model, rows).collect()}
    assert [got[i] for i in range(len(x))] == pytest.approx(want.tolist(), abs=1e-8)
    assert np.mean((want > 0.5) == label) > 0.95
    assert sorted(np.argsort(model.importance())[-2:]) == [0, 3]


def test_saved_forest_scores_weighted_rows_alike(spark, scratch):
    rows, _, _ = made_up_rows(spark, 500)
    model = models.fit_forest(rows.selectExpr("*", "if(is_fraud = 1, 2.5, 0.7) as w"), trees=3, weight_col="w")
    models.save_model(model, f"{scratch}/model")
    before, after = (models.score(m, rows).orderBy("txn_id").collect() for m in (model, models.load_model(f"{scratch}/model")))
    assert before == after and len(before) == 500


def test_trees_of_a_few_million_rows_need_no_pass_over_all_rows_per_level(spark, monkeypatch):
    rows, _, _ = made_up_rows(spark, 500)
    blocks = forest.binned_blocks(rows, forest.cut_points(rows, 7), "is_fraud", None)
    passes = []
    monkeypatch.setattr(forest, "split_large", lambda blocks, tops, *rest: [passes.append(1), [top.large.clear() for top in tops]])
    assert forest.grow_trees(blocks, 4_000_000, 2, 7, 2, 42, 20).count() == 2
    assert not passes
