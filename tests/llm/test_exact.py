"""Test exact deduplication and its hash index against a dictionary-based reference."""

from collections import Counter
from hashlib import sha256

import pytest

from cartcast.llm.exact import HashIndex, exact_duplicates
from tests.llm.corpus import (
    documents,
    named,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

TEXTS = [
    "a b",
    "ab",
    " a\x0bb",
    "a\tb\r",
    "A b",
    "🛒🛒",
    "🛒 🛒",
    "é",
    "é",
    generate_text(1, 30_000),
    f"{generate_text(1, 30_000)}x",
]


def expected_rows(rows):
    docs_by_content = {}
    for doc_id, text in named(rows):
        docs_by_content.setdefault("".join(split_words(text)), []).append(
            (-len(text or ""), doc_id)
        )
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(content.encode()).hexdigest(),
        )
        for content, group in docs_by_content.items()
        for _, doc_id in group
    ]


@pytest.mark.parametrize("key_bits", [62, 2], ids=["distinct keys", "colliding keys"])
def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(
    spark, either_plan, key_bits
):
    rows = with_edge_case_rows([*TEXTS, *["very common"] * 40])
    assert_same_rows(
        exact_duplicates(documents(spark, rows), key_bits=key_bits), expected_rows(rows)
    )


def test_extending_index_splits_only_overflowing_buckets(spark, tmp_path):
    old_rows = [(n, f"text {n}") for n in range(70)]
    new_rows = [(n, f"text  {n - 20}") for n in range(70, 300)]
    exact_duplicates(documents(spark, old_rows), f"{tmp_path}/old", bucket_keys=16)
    initial_index = HashIndex.open(spark, f"{tmp_path}/old")
    index = initial_index.extended(
        documents(spark, new_rows), f"{tmp_path}/new", bucket_keys=16
    )
    assert index.directory.global_depth > initial_index.directory.global_depth

    slots = collect_rows(index.directory.buckets())
    entries = collect_rows(index.entries.select("key", "bucket", "_metadata.file_path"))
    depths = {bucket: depth for _, depth, bucket in slots}
    bucket_sizes = Counter(bucket for _, bucket, _ in entries)
    assert sorted(slot for slot, *_ in slots) == list(
        range(2**index.directory.global_depth)
    )
    assert (
        len(entries) == 280
        and max(bucket_sizes.values()) <= 16
        and len(set(depths.values())) > 1
    )
    assert all(
        0 <= key - bucket < 2 ** (62 - depths[bucket]) for key, bucket, _ in entries
    )
    assert len({(bucket, file) for _, bucket, file in entries}) == len(bucket_sizes)
    for bucket, depth in depths.items():
        assert (
            sum(key >> 63 - depth == bucket >> 63 - depth for key, *_ in entries) > 16
        )

    actual = index.find(documents(spark, [(1, "text3"), (2, "text 60"), (3, "unseen")]))
    assert_same_rows(actual, [(1, 3, 1), (2, 80, 2), (3, None, None)])
