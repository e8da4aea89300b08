"""Feature queries that turn the dataset into encoded training sets, test sets and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartcast.operators import dataset, drift, encoding, profiling, splitting
from cartcast.operators.ordering import get_first_n_rows
from cartcast.plans import features
from cartcast.queries.labelling import SESSION_PRODUCT_DATASET_SQL
from cartcast.runtime import new_scratch_path
from cartcast.schemas import CATEGORICAL, FEATURES, PAIR_KEY, ROW_KEY
from cartcast.sources.saved_models import load_encoder, save_encoder
from cartcast.sources.tables import read_table, table_path


def read_stored_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the ``train`` or ``test`` split of ``feature_rows``."""
    return read_table(spark, data_dir, "feature_rows").where(col("split") == split)


def random_sort_key_sql(salt_expr: str, *keys: str) -> str:
    """Build the SQL equivalent of the hash-based random sort key, using the default seed.

    ``salt_expr`` is a SQL expression, and the key columns must be non-null.
    """
    key_parts = "".join(f", '|', length({key}::VARCHAR), ':', {key}" for key in keys)
    return f"md5(concat('40|', {salt_expr}{key_parts}))"


FILL_UNKNOWN_SQL = """
SELECT * REPLACE (coalesce(brand, 'unknown') AS brand, coalesce(category, 'unknown') AS category,
                  coalesce(sub_category, 'unknown') AS sub_category)
FROM cart_rows"""


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null brands, categories and sub-categories in the dataset with ``unknown``."""
    return encoding.fill_unknown(read_table(spark, data_dir, "cart_rows"))


CATEGORY_VOCABULARY_SQL = f"""
SELECT feature, text_value, row_number() OVER (PARTITION BY feature ORDER BY text_value) - 1 AS code,
       count(*) AS num_rows
FROM (UNPIVOT ({FILL_UNKNOWN_SQL}) ON brand, category, sub_category INTO NAME feature VALUE text_value)
GROUP BY feature, text_value"""


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the vocabulary that maps each brand, category and sub-category to a code."""
    vocabulary = encoding.fit_vocabulary(read_table(spark, data_dir, "cart_rows"))
    return save_encoder(vocabulary, new_scratch_path(spark, "encoder"))


SAVED_CODES_SQL = f"""
SELECT r.* REPLACE (
           coalesce(b.code, (SELECT count(*) FROM model_codes WHERE feature = 'brand')) AS brand,
           coalesce(c.code, (SELECT count(*) FROM model_codes WHERE feature = 'category')) AS category,
           coalesce(s.code, (SELECT count(*) FROM model_codes WHERE feature = 'sub_category')) AS sub_category),
       (b.code IS NULL)::BIGINT + (c.code IS NULL)::BIGINT + (s.code IS NULL)::BIGINT AS num_unseen
FROM ({FILL_UNKNOWN_SQL}) r
LEFT JOIN model_codes b ON b.feature = 'brand' AND b.text_value = r.brand
LEFT JOIN model_codes c ON c.feature = 'category' AND c.text_value = r.category
LEFT JOIN model_codes s ON s.feature = 'sub_category' AND s.text_value = r.sub_category"""

ENCODE_WITH_SAVED_CODES_SQL = f"""
SELECT user_session, product_id, brand, category, sub_category, num_unseen FROM ({SAVED_CODES_SQL})"""


def encode_with_saved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the dataset with the saved model's encoder and count the unseen values in each row."""
    encoded = encoding.label_encode(
        read_table(spark, data_dir, "cart_rows"), load_encoder(spark, data_dir)
    )
    return encoded.select(*PAIR_KEY, *CATEGORICAL, "num_unseen")


FEATURE_MATRIX_SQL = f"""
SELECT * EXCLUDE (user_id) REPLACE (
           dense_rank() OVER (ORDER BY brand) - 1 AS brand, dense_rank() OVER (ORDER BY category) - 1 AS category,
           dense_rank() OVER (ORDER BY sub_category) - 1 AS sub_category),
       if(row_number() OVER (ORDER BY {random_sort_key_sql("'split'", *PAIR_KEY)}) <= ceil(count(*) OVER () / 4),
          'test', 'train') AS split
FROM ({FILL_UNKNOWN_SQL})"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the dataset, split it into training and test sets, and write the result."""
    return features.store_feature_matrix(
        read_table(spark, data_dir, "cart_rows"), new_scratch_path(spark, "features")
    )


LABELLED_CARTS_SQL = (
    f"SELECT * FROM ({SESSION_PRODUCT_DATASET_SQL}) WHERE purchased IS NOT NULL"
)

RESUME_FEATURE_BUILD_SQL = (
    f"WITH cart_rows AS ({LABELLED_CARTS_SQL}) {FEATURE_MATRIX_SQL}"
)


def resume_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training and test sets from the log by running only the dataset stage and then resuming the build."""
    event_log = table_path(data_dir, "shop_events")
    work_dir = new_scratch_path(spark, "work")
    features.ensure_dataset_stage(spark, event_log, work_dir)
    return features.build_features(spark, event_log, work_dir)


PURCHASE_RATE_BY_FEATURE_SQL = """
SELECT feature, coalesce(value, 'unknown') AS feature_value, count(*) AS num_rows,
       sum(purchased)::BIGINT AS num_purchased, avg(purchased) AS purchase_rate
FROM (SELECT purchased,
             unnest(['brand', 'category', 'sub_category', 'hour', 'weekday', 'num_views_product']) AS feature,
             unnest([brand, category, sub_category] || [hour, weekday, num_views_product]::VARCHAR[]) AS value
      FROM cart_rows)
GROUP BY ALL"""


def purchase_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase rate by brand, category, time and product views."""
    return profiling.purchase_rate_by_feature(read_table(spark, data_dir, "cart_rows"))


REPEATED_KFOLD_SQL = f"""
SELECT row_id, repeat_no,
       ntile(4) OVER (PARTITION BY repeat_no ORDER BY {random_sort_key_sql("'fold ', repeat_no", *ROW_KEY)}) - 1 AS fold
FROM (SELECT row_id, unnest(range(3)) AS repeat_no FROM feature_rows)"""


def repeated_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every row to one of four folds in each of three repeats."""
    return splitting.repeated_kfold(
        read_table(spark, data_dir, "feature_rows"), ROW_KEY
    )


FIRST_TRAINING_ROWS_SQL = (
    "SELECT * FROM feature_rows WHERE split = 'train' ORDER BY row_id LIMIT 5"
)


def first_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five training rows, ordered by row ID."""
    return get_first_n_rows(
        read_stored_split(spark, data_dir, splitting.TRAIN), ROW_KEY
    )


def _drift_sql(feature: str) -> str:
    is_nominal = feature in drift.NOMINAL_FEATURES
    value_expr, count_suffix = (
        (feature, "")
        if is_nominal
        else (f"nullif({feature}::DOUBLE, 'NaN')", "_so_far")
    )
    unseen_condition = (
        "p = 0" if is_nominal else "NOT coalesce(x BETWEEN lowest AND highest, false)"
    )
    abs_diff = (
        f"abs(p{count_suffix} / nullif(p_all, 0) - c{count_suffix} / nullif(c_all, 0))"
    )
    return f"""
SELECT '{feature}' AS feature, * FROM (
    SELECT count(*) FILTER (is_past) AS past_rows, count(*) FILTER (NOT is_past) AS current_rows,
           count(*) FILTER (is_past AND {value_expr} IS NULL) AS past_nulls,
           count(*) FILTER (NOT is_past AND {value_expr} IS NULL) AS current_nulls
    FROM sides), (
    SELECT coalesce(sum(c) FILTER ({unseen_condition}), 0)::BIGINT AS unseen_rows,
           {f"sum({abs_diff}) / 2" if is_nominal else f"max({abs_diff})"} AS distance
    FROM (
        SELECT *, sum(p) OVER (ORDER BY x) AS p_so_far, sum(c) OVER (ORDER BY x) AS c_so_far,
               sum(p) OVER () AS p_all, sum(c) OVER () AS c_all,
               min(if(p > 0, x, NULL)) OVER () AS lowest, max(if(p > 0, x, NULL)) OVER () AS highest
        FROM (SELECT {value_expr} AS x, count(*) FILTER (is_past) AS p, count(*) FILTER (NOT is_past) AS c
              FROM sides WHERE x IS NOT NULL GROUP BY x)))"""


FEATURE_DRIFT_REPORT_SQL = f"""
WITH sides AS MATERIALIZED (
    SELECT *, true AS is_past FROM cart_rows
    UNION ALL BY NAME SELECT *, false AS is_past FROM ({LABELLED_CARTS_SQL}))
{" UNION ALL ".join(map(_drift_sql, FEATURES))}"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the historical dataset and the carts in the current log."""
    current_df = dataset.build_session_product_dataset(
        read_table(spark, data_dir, "shop_events")
    ).dropna(subset="product_id")
    return drift.feature_drift(read_table(spark, data_dir, "cart_rows"), current_df)
