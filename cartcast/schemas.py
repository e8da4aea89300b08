"""Explicit schemas for all input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()

LABEL = "purchased"
PAIR_KEY = ("user_session", "product_id")
ROW_KEY = ("row_id",)
CATEGORICAL = ("brand", "category", "sub_category")
FEATURES = (
    "product_id",
    "brand",
    "price",
    "num_views_session",
    "num_views_product",
    "category",
    "sub_category",
    "hour",
    "minute",
    "weekday",
    "duration",
    "num_prev_sessions",
    "num_prev_product_views",
)


def schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields followed by the named columns."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


EVENTS = schema(
    event_id=LONG,
    event_time=TIME,
    event_type=TEXT,
    product_id=LONG,
    category_id=LONG,
    category_code=TEXT,
    brand=TEXT,
    price=DOUBLE,
    user_id=LONG,
    user_session=TEXT,
)

EVENT_LINES = schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

DATASET = schema(
    user_session=TEXT,
    product_id=LONG,
    user_id=LONG,
    purchased=LONG,
    brand=TEXT,
    price=DOUBLE,
    num_views_session=LONG,
    num_views_product=LONG,
    category=TEXT,
    sub_category=TEXT,
    hour=LONG,
    minute=LONG,
    weekday=LONG,
    duration=LONG,
    num_prev_sessions=LONG,
    num_prev_product_views=LONG,
)

FEATURE_TYPES = {name: DOUBLE if name == "price" else LONG for name in FEATURES}

FEATURE_MATRIX = schema(
    **{
        name: FEATURE_TYPES.get(name, DATASET[name].dataType)
        for name in DATASET.names
        if name != "user_id"
    },
    split=TEXT,
)

FEATURE_ROWS = schema(row_id=LONG, split=TEXT, purchased=LONG, **FEATURE_TYPES)

MODEL_NODES = schema(
    tree=LONG,
    node=LONG,
    feature=TEXT,
    threshold=DOUBLE,
    null_left=BOOLEAN,
    left_node=LONG,
    right_node=LONG,
    leaf_value=DOUBLE,
    cover=LONG,
)

MODEL_CODES = schema(feature=TEXT, text_value=TEXT, code=LONG)

SCORE_LOG = schema(
    cart_id=LONG, model_name=TEXT, scored_at=TIME, label=LONG, score=DOUBLE
)

SETTINGS = schema(
    learning_rate=DOUBLE,
    num_iterations=LONG,
    max_depth=LONG,
    num_leaves=LONG,
    colsample_bytree=DOUBLE,
    subsample=DOUBLE,
    min_child_samples=LONG,
    reg_alpha=DOUBLE,
    reg_lambda=DOUBLE,
)

SEARCH_TRIALS = schema(*schema(trial_id=LONG, study_id=LONG, trial_no=LONG), *SETTINGS)

TRIAL_FOLDS = schema(trial_id=LONG, fold=LONG, train_f1=DOUBLE, test_f1=DOUBLE)

TABLES = {
    "shop_events": EVENTS,
    "late_events": EVENTS,
    "event_lines": EVENT_LINES,
    "cart_rows": DATASET,
    "feature_rows": FEATURE_ROWS,
    "model_nodes": MODEL_NODES,
    "model_codes": MODEL_CODES,
    "score_log": SCORE_LOG,
    "search_trials": SEARCH_TRIALS,
    "trial_folds": TRIAL_FOLDS,
}


def with_extras(base_schema: StructType, event_schema: StructType) -> StructType:
    """Extend ``base_schema`` with the ``event_schema`` fields not in ``EVENTS``; these become features."""
    return schema(
        *base_schema,
        *(field for field in event_schema if field.name not in EVENTS.names),
    )
