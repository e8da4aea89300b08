"""Batch scoring and refresh of a saved model on new data."""

from pyspark.sql import DataFrame

from cartcast.models.learners import select_features
from cartcast.models.renewal import refresh_leaf_values, with_leaf_values
from cartcast.models.scoring import score_rows
from cartcast.operators.dataset import build_session_product_dataset
from cartcast.operators.encoding import label_encode
from cartcast.schemas import LABEL, PAIR_KEY
from cartcast.sources.saved_models import (
    has_encoder,
    load_encoder,
    load_model,
    save_encoder,
    save_model,
)
from cartcast.sources.tables import read_table, store


def score_event_log(events: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Write the purchase probability of each carted or purchased product, using a saved encoder and model."""
    spark = events.sparkSession
    carts = build_session_product_dataset(events).dropna(subset="product_id")
    model = load_model(spark, model_folder, select_features(carts))
    scored = score_rows(model, label_encode(carts, load_encoder(spark, model_folder)))
    return store(
        scored.select(*PAIR_KEY, "user_id", LABEL, "score", "predicted"), output
    )


def refresh_model(train: DataFrame, model_folder: str, output_folder: str) -> DataFrame:
    """Save a copy of a model and its encoder with leaf values refitted on ``train``; return the new leaf values."""
    spark = train.sparkSession
    leaf_values = refresh_leaf_values(
        load_model(spark, model_folder, select_features(train)), train
    )
    save_model(
        with_leaf_values(read_table(spark, model_folder, "model_nodes"), leaf_values),
        output_folder,
    )
    if has_encoder(spark, model_folder):
        save_encoder(load_encoder(spark, model_folder), output_folder)
    return leaf_values
