"""Test repeated-passage detection and removal against a brute-force index of all word windows."""

from random import Random

import pytest

from cartcast.llm.passages import find_repeated_passages, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    named,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import SKEW_JOIN_CONF, assert_same_rows, configured, collect_rows


def find_window_occurrences(rows, size):
    occurrences = {}
    for doc_id, text in named(rows):
        words = split_words(text)
        for start in range(len(words) - size + 1):
            occurrences.setdefault(tuple(words[start : start + size]), set()).add(
                (doc_id, start)
            )
    return occurrences.values()


def test_removes_only_words_in_windows_seen_in_earlier_documents(spark):
    shared = split_words(generate_text(1, 120))
    long_text = generate_text(2, 30_000)
    texts = [
        " ".join(shared),
        f"{generate_text(3, 30)}\n"
        + "\t ".join(shared[10:60])
        + f" {generate_text(4, 70)}",
        f"{generate_text(5, 30)} {' '.join(shared[10:59])} one word short",
        " ".join([*shared[:55], "changed", *shared[56:]]),
        f"x{' '.join(shared[:50])}x",
        " ".join(shared).upper(),
        " ".join([*shared[40:60], *split_words(generate_text(4, 70))[:30]]),
        f"{generate_text(6, 60)} {generate_text(6, 60)}",
        "la " * 80,
        "la " * 50,
        "la di " * 200,
        "di la " * 30,
        long_text,
        long_text[len(long_text) // 2 :],
    ]
    rows = with_edge_case_rows(texts)
    duplicates = (
        occurrence
        for occurrences in find_window_occurrences(rows, 50)
        for occurrence in occurrences
        if occurrence[0] > min(occurrences)[0]
    )
    removed_positions = {
        (doc_id, start + offset) for doc_id, start in duplicates for offset in range(50)
    }
    expected = []
    for doc_id, text in named(rows):
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if (doc_id, position) not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                " ".join(remaining_words),
                len(split_words(text)),
                len(split_words(text)) - len(remaining_words),
            )
        )
    assert [row[3] for row in expected[:10]] == [0, 50, 0, 119, 0, 0, 50, 0, 0, 50]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), keep_layout=False).drop(
            "removed"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("shard_bytes", "settings"),
    [(100, SKEW_JOIN_CONF), (1 << 20, {})],
    ids=["crowded", "one shard"],
)
def test_finds_every_repeated_window_and_its_first_document(
    spark, shard_bytes, settings
):
    rng, size = Random(7), 6
    rows = [
        (doc_id, " ".join(rng.choices("aaabbc", k=rng.randrange(40))))
        for doc_id in range(150)
    ]
    rows += [
        (
            doc_id,
            f"{generate_text(doc_id, 9)} {generate_text(0, 7)} {generate_text(-doc_id - 999, 9)}",
        )
        for doc_id in range(150, 250)
    ]
    with configured(spark, settings):
        passages = collect_rows(
            find_repeated_passages(documents(spark, rows), size, shard_bytes)
        )
    covered_windows = [
        (doc, position, first_doc)
        for doc, start, stop, first_doc in passages
        for position in range(start, stop - size + 1)
    ]
    repeated_windows = [
        occurrences
        for occurrences in find_window_occurrences(rows, size)
        if min(occurrences)[0] < max(occurrences)[0]
    ]
    assert_same_rows(
        covered_windows,
        [
            (*occurrence, min(occurrences)[0])
            for occurrences in repeated_windows
            for occurrence in occurrences
        ],
    )


def test_preserves_layout_of_remaining_text(spark):
    rows = [(1, " a b c\n"), (2, "first\n\na  b\tc second,\nthird a b c")]
    cleaned = remove_repeated_passages(documents(spark, rows), window=3).select(
        "doc_id", "text", "removed"
    )
    spans = [{"start": 1, "stop": 4}, {"start": 6, "stop": 9}]
    assert_same_rows(
        cleaned, [(1, " a b c\n", []), (2, "first\n\nsecond,\nthird ", spans)]
    )
