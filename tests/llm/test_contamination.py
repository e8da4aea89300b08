"""Test the containment search against a brute-force comparison of all document-item pairs."""

import re
from random import Random

import pyarrow as pa
import pytest

from cartcast.llm.contamination import (
    ContainmentRule,
    ItemIndex,
    contained_items,
    contamination_report,
)
from cartcast.llm.words import Words
from tests.llm.corpus import documents, named, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, create_dataframe

BENCHMARK_ITEMS = [
    (size, generate_text(size, size))
    for size in (4, 5, 6, 14, 20, 21, 37, 60, 150, 700)
]


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def make_contaminated_text(rng: Random, item: str) -> str:
    """Return a text containing the item intact, truncated, with one word replaced, or split by filler."""
    words = item.split()
    position = rng.randrange(len(words))
    filler = generate_text(rng.random(), rng.choice([0, 30, 600]))
    fragmented = [*words[:position], filler, *words[position:]]
    altered = [*words[:position], "x", *words[position + 1 :]]
    words = rng.choice(
        [words, words[: round(len(words) * rng.uniform(0.7, 1))], fragmented, altered]
    )
    return f"{filler} {rng.choice([' ', ', ', '\n']).join(words).title()}. {filler}"


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 600], ids=["one block", "several blocks"]
)
def test_search_finds_all_contained_items(spark, block_bytes):
    rng = Random(1)
    texts = [
        BENCHMARK_ITEMS[3][1],
        f"{generate_text(0, 30_000)} {BENCHMARK_ITEMS[3][1]}",
        *(make_contaminated_text(rng, item) for _, item in BENCHMARK_ITEMS * 30),
    ]
    rows = with_edge_case_rows(texts)
    item_shingles = [(item_id, shingles(item)) for item_id, item in BENCHMARK_ITEMS[1:]]
    doc_shingles = {doc_id: shingles(text) for doc_id, text in named(rows)}
    scores = [
        (doc, item, len(item_set & doc_set) / len(item_set))
        for doc, doc_set in doc_shingles.items()
        for item, item_set in item_shingles
    ]
    expected = [match for match in scores if match[2] >= 0.8]
    assert len(expected) > 150 and sum(0.5 < score < 0.8 for *_, score in scores) > 20
    items = create_dataframe(
        spark,
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[3], (1, None), (2, "")],
        "item_id long, text string",
    )
    assert_same_rows(
        contained_items(documents(spark, rows), items, block_bytes=block_bytes),
        expected,
    )


def test_unrelated_documents_produce_no_candidates():
    index = ItemIndex.of(
        pa.table(list(zip(*BENCHMARK_ITEMS)), ["item_id", "text"]), ContainmentRule()
    )
    assert [partition.window for partition in index.partitions] == [
        8,
        16,
        32,
        64,
        256,
        1024,
    ]
    assert (
        len(
            index.candidates(
                Words.folded(
                    pa.array(
                        [generate_text(-seed / 7, 500, "klmnop") for seed in range(50)]
                    )
                )
            )
        )
        == 0
    )


def build_templated_index(template_words: int) -> tuple[list[str], ItemIndex]:
    texts = [
        f"{generate_text(0.5, template_words)} {generate_text(seed, 44 - template_words)}"
        for seed in range(300)
    ]
    return texts, ItemIndex.of(
        pa.table([list(range(len(texts))), texts], ["item_id", "text"]),
        ContainmentRule(),
    )


def test_benchmark_template_alone_produces_no_candidates():
    _, index = build_templated_index(15)
    templated_texts = [
        f"{generate_text(0.5, 15)} {generate_text(seed, 100, 'klmnop')}"
        for seed in range(50)
    ]
    assert len(index.candidates(Words.folded(pa.array(templated_texts)))) == 0


@pytest.mark.parametrize("template_words", [15, 30, 40, 44])
def test_template_counts_towards_containment(template_words):
    items, index = build_templated_index(template_words)
    texts = [
        " ".join([generate_text(n, n, "klm"), *item.split()[: 34 + n % 4]])
        for n, item in enumerate(items[:100])
    ]
    item_shingles = [shingles(item) for item in items]
    doc_shingles = [shingles(text) for text in texts]
    scores = [
        (d, i, len(item_set & doc_set) / len(item_set))
        for d, doc_set in enumerate(doc_shingles)
        for i, item_set in enumerate(item_shingles)
    ]
    expected = [match for match in scores if match[2] >= 0.8]
    actual = index.search(
        pa.record_batch([list(range(len(texts))), texts], ["doc_id", "text"])
    )
    assert len({doc_id for doc_id, *_ in expected}) == 50
    assert_same_rows(pa.table(actual), expected)


def test_items_shorter_than_a_shingle_match_nothing(spark):
    items = create_dataframe(spark, BENCHMARK_ITEMS[:1], "item_id long, text string")
    assert (
        contained_items(documents(spark, [(1, BENCHMARK_ITEMS[0][1])]), items).collect()
        == []
    )


def test_batch_without_shingles_has_no_matches():
    index = ItemIndex.of(
        pa.table(list(zip(*BENCHMARK_ITEMS)), ["item_id", "text"]), ContainmentRule()
    )
    assert (
        len(
            index.search(
                pa.record_batch([[1, 2], ["", "two words"]], ["doc_id", "text"])
            )["doc_id"]
        )
        == 0
    )


def test_report_keeps_duplicate_rows_and_counts_items_with_null_id(spark):
    text_a = generate_text(1, 20)
    text_b = generate_text(2, 20)
    items = create_dataframe(
        spark, [(7, text_a), (5, text_a), (None, text_b)], "item_id long, text string"
    )
    docs = documents(
        spark, [(1, text_a), (1, text_a), (2, text_b), (3, None), (None, text_a)]
    )
    expected = [*[(1, True, [5, 7], 1.0)] * 2, (2, True, [], 1.0), (3, False, [], 0.0)]
    assert_same_rows(contamination_report(docs, items), expected)
