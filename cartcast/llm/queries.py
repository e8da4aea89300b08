"""Predefined ``(spark, data_dir)`` queries that run each corpus operator on a full table.

Queries that can be expressed in plain SQL are followed by a DuckDB reference query, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, sha2

from cartcast.llm import (
    contamination,
    exact,
    language,
    mixing,
    passages,
    quality,
    simhash,
    tokens,
    toxicity,
    warc,
)
from cartcast.llm.samples import held_out
from cartcast.llm.tables import read_corpus
from cartcast.runtime import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2

# (number of folds, fold held out from training) for each model.
QUALITY_HOLDOUT = 3, 1
LANGUAGE_HOLDOUT = 4, 2
TOXICITY_HOLDOUT = 5, 0


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the remaining text."""
    cleaned = passages.remove_repeated_passages(
        read_corpus(spark, data_dir), keep_layout=False
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM texts),
windows AS (
    SELECT *, CASE WHEN place + 50 <= n THEN string_agg(word, ' ') OVER ahead END AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen FROM windows),
marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
linked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
        AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and the term that lowers its score the most."""
    docs = read_corpus(spark, data_dir)
    model = quality.fit_quality(
        docs, _read_training_labels(spark, data_dir, QUALITY_HOLDOUT)
    )
    return _select_predictions(
        quality.score_quality(docs, model), QUALITY_HOLDOUT, "weakest"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read_corpus(spark, data_dir)
    predictions = language.identify_languages(docs, fit_language_model(docs))
    return predictions.select(
        "doc_id", held_out(*LANGUAGE_HOLDOUT), "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the terms and labelled examples that explain it."""
    docs = read_corpus(spark, data_dir)
    model, term_counts = toxicity.fit_toxicity(
        docs, _read_training_labels(spark, data_dir, TOXICITY_HOLDOUT)
    )
    return _select_predictions(
        toxicity.score_toxicity(term_counts, model),
        TOXICITY_HOLDOUT,
        "terms",
        "neighbours",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with the size and target of its source."""
    sizes = mixing.document_sizes(read_corpus(spark, data_dir))
    targets = compute_mix_targets(sizes)
    sampled_counts = (
        mixing.mix(sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("taken"))
    )
    report = (
        mixing.join_on_source(sizes, targets)
        .join(sampled_counts, "doc_id", "left")
        .fillna(0, ["taken"])
    )
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same text, ignoring whitespace."""
    return exact.exact_duplicates(read_corpus(spark, data_dir))


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM texts"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and list the matching benchmark items."""
    return contamination.contamination_report(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)),
words AS (SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM texts),
shingles AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place + 5 <= n),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
matches AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item GROUP BY id, item_id, size HAVING share >= 0.8)
SELECT doc_id, count(share) > 0 AS contaminated,
       coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
       coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the model's context length."""
    counts = tokens.count_tokens(
        read_corpus(spark, data_dir), tokens.TokenCounter.load(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def fit_language_model(docs: DataFrame) -> language.LanguageModel:
    return language.fit_languages(docs.where(~held_out(*LANGUAGE_HOLDOUT)))


def compute_mix_targets(sizes: DataFrame) -> DataFrame:
    return mixing.compute_source_targets(
        sizes,
        mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS),
        MIX_SHARE,
        MIX_EPOCHS,
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, holdout: tuple[int, int]
) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").where(~held_out(*holdout))


def _select_predictions(
    scored: DataFrame, holdout: tuple[int, int], *explanation_cols: str
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(*holdout), "score", predicted, *explanation_cols
    )
