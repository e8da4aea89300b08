"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import re
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cartcast.llm import simhash
from cartcast.llm.components import find_connected_components
from cartcast.sources.scratch import Scratch
from tests.llm.corpus import (
    documents,
    named,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import SKEW_JOIN_CONF, assert_same_rows, configured, create_dataframe


def to_signed_int64(number: int) -> int:
    return number - (number >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(fingerprints: list[tuple[int, int]]) -> list[tuple]:
    edges = [
        (src, dst)
        for src, left in fingerprints
        for dst, right in fingerprints
        if (left ^ right).bit_count() <= 3
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in fingerprints}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = min(component_ids[src], component_ids[dst])
    return [
        (doc_id, to_signed_int64(value), component_ids[doc_id])
        for doc_id, value in fingerprints
    ]


def test_assigns_fingerprint_and_component_to_documents(spark, either_plan):
    text = generate_text(1, 2_000)
    rows = with_edge_case_rows(
        [
            text,
            text.upper(),
            f"{text} more",
            "Two É",
            "two É",
            "two é",
            "a b c d",
            generate_text(2, 30_000),
        ]
    )
    expected = groups([(doc_id, fingerprint(text)) for doc_id, text in named(rows)])
    assert [row[2] for row in expected[:6]] == [-1, -1, -1, 2, 2, 4]
    assert_same_rows(simhash.near_duplicates(documents(spark, rows)), expected)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng, values = Random(2), [2**63 + 12_345]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        )
    fingerprints = list(enumerate(rng.sample(values, len(values))))
    fingerprints_df = create_dataframe(
        spark,
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints],
        "doc_id long, fingerprint long",
    )
    with patch.object(simhash, "fingerprints", return_value=fingerprints_df):
        actual = simhash.near_duplicates(documents(spark, []), bucket_rows=12)
    assert_same_rows(actual, groups(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 20, 63])
def test_bit_sliced_counters_match_popcount(radius):
    rng = Random(radius)
    fingerprints = np.array(
        [sum(1 << bit for bit in rng.sample(range(64), n % 65)) for n in range(192)],
        np.uint64,
    )
    blocks = np.arange(300) % 3
    queries = fingerprints[np.arange(300) % 100]
    lane_masks = np.array([rng.getrandbits(64) for _ in blocks], np.uint64)
    within_radius = (
        np.bitwise_count(fingerprints.reshape(3, 64)[blocks] ^ queries[:, None])
        <= radius
    )
    expected = [
        sum(1 << int(lane) for lane in np.flatnonzero(matches)) & int(mask)
        for matches, mask in zip(within_radius, lane_masks)
    ]
    assert (
        simhash.lanes_within_radius(
            simhash.to_bit_planes(fingerprints), blocks, queries, lane_masks, radius
        ).tolist()
        == expected
    )


def test_finds_connected_components_of_long_path_and_large_star(spark):
    path = Random(3).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 700),
    ]
    with configured(spark, SKEW_JOIN_CONF), Scratch(spark, "test") as scratch:
        roots = find_connected_components(
            create_dataframe(spark, edges, "one long, other long"), scratch
        )
        assert_same_rows(
            roots,
            [
                *((n, 0) for n in range(1, 60)),
                *((n, 100) for n in [*range(101, 400), 500]),
            ],
        )
