"""Check SHAP explanations and leaf refreshes of a saved model against brute-force reference implementations."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, isnull

from cartcast.models import explain
from cartcast.models.ensemble import TreeEnsemble
from cartcast.plans.diagnostics import validate_saved_model
from cartcast.plans.scoring import refresh_model
from cartcast.queries import evaluation, explanation
from cartcast.queries.features import read_stored_split
from cartcast.queries.scoring import SCORED_ROWS_SQL
from cartcast.schemas import FEATURE_ROWS, FEATURES, ROW_KEY
from cartcast.sources import saved_models
from cartcast.sources.tables import read_table
from tests import odd_shop
from tests.brute_force import BruteForceEnsemble, sigmoid
from tests.support import assert_same_rows, run_sql, write_tables


def get_split_rows(tables, split: str) -> list[dict]:
    return [
        dict(zip(FEATURE_ROWS.names, row))
        for row in tables["feature_rows"]
        if row[1] == split
    ]


def records(pdf: pd.DataFrame) -> list[tuple]:
    return list(pdf.reset_index().itertuples(index=False))


@pytest.fixture(scope="module")
def trees(odd):
    return BruteForceEnsemble(odd["model_nodes"])


@pytest.fixture(scope="module")
def truth(odd, trees) -> pd.DataFrame:
    pdf = pd.DataFrame(
        {
            **row,
            "feature": name,
            "value": row[name],
            "shap": shap,
            "margin": trees.worth(row, FEATURES),
        }
        for row in get_split_rows(odd, "test")
        for name, shap in trees.shapley(row).items()
    )
    return pdf.assign(strength=pdf.shap.abs(), value=pdf.value.astype(float))


def test_shap_values(spark, odd_dir, truth):
    expected = truth.set_index(["row_id", "feature"])[["value", "shap"]]
    shap_df = explanation.shap_values(spark, odd_dir)
    assert_same_rows(shap_df.fillna(float("nan")), records(expected))
    assert shap_df.where(isnull("feature_value")).count() > 0


def test_shap_values_for_path_with_eleven_features():
    rng = Random(6)
    nodes = [(0, 24, "", 0.0, False, -1, -1, 3.0, 2)]
    for level in reversed(range(12)):
        node, cover = 2 * level, nodes[-1][-1] + level + 1
        nodes.append(
            (0, node + 1, "", 0.0, False, -1, -1, rng.uniform(-1, 1), level + 1)
        )
        nodes.append(
            (0, node, FEATURES[level % 11], 0.15, False, node + 1, node + 2, 0.0, cover)
        )
    batch = np.random.default_rng(6).random((len(FEATURES), 4))
    expected = [
        list(BruteForceEnsemble(nodes).shapley(dict(zip(FEATURES, row))).values())
        for row in batch.T
    ]
    np.testing.assert_allclose(
        TreeEnsemble.from_rows(nodes, FEATURES).contributions(batch).T,
        expected,
        atol=1e-12,
    )


def test_margins_for_tree_with_more_than_256_leaves():
    nodes = odd_shop.model_nodes(Random(1), depths=(15,))
    model = TreeEnsemble.from_rows(nodes, FEATURES)
    trees = BruteForceEnsemble(nodes)
    batch = np.random.default_rng(7).choice(
        [np.nan, 0, 1, 1.5, 2, 3, 4], (len(FEATURES), 500)
    )
    assert model.num_leaves() > 256
    assert list(model.staged_margins(batch)[-1]) == [
        trees.worth(dict(zip(FEATURES, row)), FEATURES) for row in batch.T
    ]


def test_shap_probability(spark, odd_dir, trees, truth):
    base_value = trees.worth({}, ())
    expected = [
        (
            row_id,
            base_value,
            group.shap.clip(lower=0).sum(),
            group.shap.clip(upper=0).sum(),
            sigmoid(group.margin.max()),
        )
        for row_id, group in truth.groupby("row_id")
    ]
    assert_same_rows(explanation.shap_probability(spark, odd_dir), expected)


def test_shap_additivity_violation_fails_job(spark, odd_dir):
    model = saved_models.load_model(spark, odd_dir)
    shap_df = explain.with_shap_values(model, read_stored_split(spark, odd_dir, "test"))
    with pytest.raises(Exception, match="do not add up"):
        explain.shap_probability(shap_df, model.base_value() + 0.01, ROW_KEY).collect()


def test_shap_additivity_holds_for_full_size_model(spark, shop_dir):
    scores = run_sql(
        shop_dir, f"SELECT row_id, score FROM ({SCORED_ROWS_SQL}) WHERE split = 'test'"
    )
    assert_same_rows(
        explanation.shap_probability(spark, shop_dir).select("row_id", "probability"),
        scores,
    )


def test_explain_rows(spark, odd_dir, truth):
    def format_caption(entry) -> str:
        return f"{entry.feature} ({np.format_float_positional(entry.value, trim='0')})"

    expected = [
        (row_id, entry.feature, rank, format_caption(entry), entry.shap)
        for row_id, group in truth.groupby("row_id")
        for rank, entry in enumerate(
            sorted(group.itertuples(), key=lambda e: (-round(e.shap, 9), e.feature)),
            start=1,
        )
    ]
    assert_same_rows(explanation.explain_rows(spark, odd_dir), expected)


def test_shap_importance(spark, odd_dir, truth):
    ranking = sorted(
        truth.groupby("feature").strength.mean().items(),
        key=lambda item: (-round(item[1], 9), item[0]),
    )
    expected = [(*item, rank) for rank, item in enumerate(ranking, start=1)]
    assert_same_rows(explanation.shap_importance(spark, odd_dir), expected)
    expected_full_sample = [
        (name, truth.row_id.nunique(), mean) for name, mean in ranking
    ]
    assert_same_rows(
        explanation.sampled_shap_importance(spark, odd_dir), expected_full_sample
    )


def test_sampled_importance_approximates_exact_importance(spark, odd, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {**odd, "feature_rows": odd_shop.feature_rows(Random(8), count=15_000)},
    )
    exact = {
        row.feature: row.mean_abs_shap
        for row in explanation.shap_importance(spark, data_dir).collect()
    }
    sampled = explanation.sampled_shap_importance(spark, data_dir).collect()
    assert {row.sample_rows for row in sampled} == {2_000}
    assert {row.feature: row.mean_abs_shap for row in sampled} == pytest.approx(
        exact, rel=0.1
    )


def test_shap_summary(spark, odd_dir, truth, either_plan):
    expected = [
        (
            name,
            *group.shap.quantile([0, 0.25, 0.5, 0.75, 1]),
            group.value.cov(group.shap, ddof=0),
        )
        for name, group in truth.groupby("feature")
    ]
    assert_same_rows(explanation.shap_summary(spark, odd_dir), expected)


def test_shap_dependence(spark, odd_dir, truth):
    subset = truth[
        truth.feature.isin(["product_id", "hour", "num_views_session"])
    ].astype({"value": int})
    expected = subset.groupby(["feature", "value"]).shap.agg(
        ["count", "mean", "min", "max"]
    )
    assert_same_rows(explanation.shap_dependence(spark, odd_dir), records(expected))


def test_shap_by_outcome(spark, odd_dir, truth):
    outcome = np.array(["tn", "fn", "fp", "tp"])[
        2 * (truth.margin > 0) + truth.purchased
    ]
    groups = truth.assign(outcome=outcome).groupby(["outcome", "feature"])
    expected = groups.agg({"row_id": "count", "shap": "mean", "strength": "mean"})
    assert_same_rows(explanation.shap_by_outcome(spark, odd_dir), records(expected))


@pytest.mark.parametrize(
    "name",
    [
        *(
            "shap_values",
            "shap_probability",
            "explain_rows",
            "shap_importance",
            "sampled_shap_importance",
        ),
        *("shap_summary", "shap_dependence", "shap_by_outcome"),
    ],
)
def test_empty_test_split_returns_no_explanations(spark, empty_dir, name):
    assert getattr(explanation, name)(spark, empty_dir).collect() == []


def test_validation_writes_every_table(spark, odd_dir, trees, truth, tmp_path):
    row_id = int(truth.row_id.max())
    test_df = read_stored_split(spark, odd_dir, "test")
    summary = validate_saved_model(
        test_df, ROW_KEY, odd_dir, str(tmp_path), col("row_id") == row_id
    )

    rows = truth.drop_duplicates("row_id")
    negatives, positives = (
        rows.margin[rows.purchased == label].map(sigmoid).to_numpy() for label in (0, 1)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    stats = [
        stat_fn(scores)
        for scores in (negatives, positives)
        for stat_fn in (np.mean, np.median)
    ]
    importance = truth.groupby("feature").strength.mean()
    assert_same_rows(
        summary,
        [
            (
                len(rows),
                len(positives),
                auc,
                *stats,
                trees.worth({}, ()),
                importance.idxmax(),
                importance.max(),
            )
        ],
    )

    def read_output(name: str):
        return spark.read.parquet(f"{tmp_path}/{name}")

    scores = f"SELECT 'saved' AS model_name, label, score FROM ({SCORED_ROWS_SQL}) WHERE split = 'test'"
    for name in ("score_histogram", "calibration_curve", "roc_curve", "pr_curve"):
        sql = getattr(evaluation, f"{name.upper()}_SQL")
        assert_same_rows(
            read_output(name),
            run_sql(odd_dir, f"WITH score_log AS MATERIALIZED ({scores}) FROM ({sql})"),
        )
    for name in ("shap_importance", "shap_summary", "shap_dependence"):
        assert_same_rows(read_output(name), getattr(explanation, name)(spark, odd_dir))
    assert_same_rows(
        read_output("explain_rows"),
        explanation.explain_rows(spark, odd_dir).where(col("row_id") == row_id),
    )


def test_validation_without_test_rows(spark, empty_dir, trees):
    summary = explanation.validate_saved_model(spark, empty_dir)
    assert_same_rows(summary, [(0, 0, *[None] * 5, trees.worth({}, ()), None, None)])


@pytest.mark.parametrize("rows", [150, 0])
def test_refreshed_leaves_match_reference_and_are_saved(spark, odd, tmp_path, rows):
    tables = {
        "feature_rows": odd["feature_rows"][:rows],
        "model_nodes": odd_shop.model_nodes(
            Random(9), depths=(3, 0, 4) * (8 if rows else 1)
        ),
    }
    trees = BruteForceEnsemble(tables["model_nodes"])
    train = get_split_rows(tables, "train")
    labels = np.array([row["purchased"] for row in train])
    margins = np.zeros(len(train))
    expected = []
    for tree in trees.numbers:
        leaf_ids = np.array([trees.leaf(tree, row) for row in train])
        probs = 1 / (1 + np.exp(-margins))
        for leaf in (
            node
            for (tree_id, node), (feature, *_) in trees.nodes.items()
            if tree_id == tree and not feature
        ):
            in_leaf = leaf_ids == leaf
            value = (
                0.1
                * (labels - probs)[in_leaf].sum()
                / (1 + (probs * (1 - probs))[in_leaf].sum())
            )
            margins[in_leaf] += value
            expected.append((tree, leaf, int(in_leaf.sum()), value))

    data_dir = write_tables(tmp_path, tables)
    assert_same_rows(
        refresh_model(
            read_stored_split(spark, data_dir, "train"), data_dir, f"{tmp_path}/new"
        ),
        expected,
    )
    leaf_values = {(tree, leaf): value for tree, leaf, _, value in expected}
    expected_nodes = [
        (*node[:7], leaf_values.get(node[:2], 0.0), node[8])
        for node in tables["model_nodes"]
    ]
    assert_same_rows(
        read_table(spark, f"{tmp_path}/new", "model_nodes"), expected_nodes
    )


def test_load_model_rejects_too_many_nodes(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(saved_models, "MOST_NODES", 10)
    with pytest.raises(ValueError, match="more than 10 nodes"):
        saved_models.load_model(spark, odd_dir)


def test_load_model_rejects_unknown_features(spark, odd_dir):
    with pytest.raises(ValueError, match="not one of the features"):
        saved_models.load_model(spark, odd_dir, ["hour"])
