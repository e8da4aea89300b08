"""Test per-source targets, block scheduling and chunking in source mixing."""

import math
from collections import Counter

import numpy as np
import pytest

from cartcast.llm import mixing
from tests.llm.corpus import (
    documents,
    named,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import (
    SKEW_JOIN_CONF,
    assert_same_rows,
    configured,
    create_dataframe,
    collect_rows,
)

BLOCK_SIZE = 16
SOURCES = ["web", "web", "web", "books", "Zines", None]
ROWS = [
    (doc_id, text, SOURCES[(doc_id or 0) % len(SOURCES)])
    for doc_id, text in with_edge_case_rows(
        [generate_text(1, 5_000), *(generate_text(n, n % 90) for n in range(200))]
    )
]


@pytest.fixture(scope="module")
def mixed(spark):
    docs = documents(spark, ROWS, ", source string")
    sizes = mixing.document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes, (3, 1, 2)), 1.5, 2
    )
    chunks = mixing.attach_chunk_texts(
        docs, mixing.mix(sizes, targets, BLOCK_SIZE)
    ).collect()
    return sizes, targets, sorted(chunks, key=lambda chunk: (chunk.slot, chunk.offset))


def test_excess_budget_of_capped_sources_is_redistributed(mixed):
    word_counts = Counter()
    for _, text, source in set(named(ROWS)):
        word_counts[source] += len(split_words(text))
    weights, capped_sources = {"Zines": 3, "books": 1, "web": 2, None: 3}, set()
    for _ in weights:
        remaining_budget = 1.5 * word_counts.total() - sum(
            2 * word_counts[source] for source in capped_sources
        )
        scale = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped_sources
        )
        capped_sources |= {
            source
            for source, weight in weights.items()
            if scale * weight > 2 * word_counts[source]
        }
    expected = [
        (name, word_counts[name], weight, min(scale * weight, 2.0 * word_counts[name]))
        for name, weight in weights.items()
    ]
    assert capped_sources
    assert_same_rows(
        mixed[1].drop("source_docs"),
        [(*row[:2], float(row[2]), row[3]) for row in expected],
    )


def test_unweighted_sources_get_zero_and_caps_apply_when_budget_is_unmet(spark):
    rows = [(1, "a", 10), (2, "b", 90), (3, "c", 5), (4, "d", 0)]
    sizes = create_dataframe(spark, rows, "doc_id long, source string, size long")
    weights = create_dataframe(
        spark,
        [("a", 1.0), ("c", None), ("d", 1.0), ("absent", 5.0)],
        "source string, weight double",
    )
    targets = mixing.compute_source_targets(sizes, weights, 1, 2.5).select(
        "source", "target"
    )
    assert_same_rows(targets, [("a", 25.0), ("b", 0.0), ("c", 0.0), ("d", 0.0)])


def test_weights_and_targets_handle_high_source_cardinality(spark):
    num_sources = 150_000
    sizes = spark.range(num_sources).selectExpr(
        "nullif(lpad(id, 6, '0'), '149999') AS source", "id % 97 AS size"
    )
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes, (3, 1, 2)), 1.5, 2
    )
    actual = targets.toPandas().sort_values("source", na_position="last")
    scale = (actual.target / actual.weight).max()
    assert actual.weight.tolist() == [3, 1, 2] * (num_sources // 3)
    assert actual.target.sum() == pytest.approx(1.5 * actual.source_size.sum())
    assert np.allclose(
        actual.target, np.minimum(scale * actual.weight, 2 * actual.source_size)
    )


def test_chunks_fill_fixed_size_blocks_and_meet_targets(mixed):
    _, targets, chunks = mixed
    doc_words = {doc_id: split_words(text) for doc_id, text, _ in ROWS}
    block_sizes = Counter()
    words_per_source = Counter()
    for chunk in chunks:
        assert chunk.offset == block_sizes[chunk.slot] and chunk.n_words > 0
        assert (
            split_words(chunk.text)
            == doc_words[chunk.doc_id][
                chunk.first_word : chunk.first_word + chunk.n_words
            ]
        )
        block_sizes[chunk.slot] += len(split_words(chunk.text))
        words_per_source[chunk.source] += chunk.n_words
    assert list(block_sizes) == list(range(len(block_sizes))) and sum(
        size != BLOCK_SIZE for size in block_sizes.values()
    ) <= len(words_per_source)
    assert words_per_source == {
        row.source: math.floor(row.target) for row in targets.collect()
    }
    sampled_words = [
        (c.doc_id, c.epoch, c.first_word + offset)
        for c in chunks
        for offset in range(c.n_words)
    ]
    assert len(set(sampled_words)) == len(sampled_words) and {
        epoch for _, epoch, _ in sampled_words
    } == {0, 1}


def test_stream_prefixes_keep_source_proportions_and_documents_are_shuffled(mixed):
    stream = np.array(
        list({chunk.slot: str(chunk.source) for chunk in mixed[2]}.values())
    )
    for source in set(stream):
        drift = np.cumsum((stream == source) - np.mean(stream == source))
        assert np.abs(drift).max() < 4
    order = [
        chunk.doc_id
        for chunk in mixed[2]
        if chunk.source == "web" and chunk.first_word == chunk.epoch == 0
    ]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.4


def test_mix_is_deterministic_regardless_of_partitioning(spark, mixed):
    sizes, targets, chunks = mixed
    with configured(spark, {**SKEW_JOIN_CONF, "spark.sql.shuffle.partitions": "3"}):
        rerun_rows = collect_rows(mixing.mix(sizes.repartition(5), targets, BLOCK_SIZE))
    assert_same_rows(rerun_rows, [chunk[:-1] for chunk in chunks])


@pytest.mark.parametrize("cells", [1, 2, 6, 210, 30_030, 2**40])
def test_stride_is_coprime_with_cell_count(cells):
    assert math.gcd(mixing.find_golden_ratio_stride(cells), cells) == 1
