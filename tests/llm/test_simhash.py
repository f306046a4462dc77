from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pitchledger.llm import jobs, simhash
from pitchledger.llm.pigeonring import Probes, find_spanning_edges
from tests.llm.corpus import EDGE_CASE_ROWS, documents_from_texts, generate_text, words
from tests.support.frames import row_multiset, make_df, collect_rows, settings


def expected_fingerprint(text: str | None, width: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[n : n + width]).encode(), 42)
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_component_ids(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def expected_groups(texts: dict) -> dict:
    fingerprints = {
        doc_id: expected_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    component_ids = connected_component_ids(fingerprints, edges)
    return {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    }


@pytest.mark.parametrize("agreed", [0, 0x00FF00FFFF0000FF])
def test_probes_cover_every_three_bit_difference(agreed):
    probes = Probes([agreed], 3)
    free_bits = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    differences = np.array(
        [sum(bits) for bits in combinations(free_bits, 3)], np.uint64
    )
    is_found = np.zeros(len(differences), bool)
    for probe_index, key_mask in enumerate(probes.key_masks):
        candidates = np.flatnonzero(differences & key_mask == 0)
        is_found[
            candidates[
                probes.within_budgets(
                    differences[candidates], np.full(len(candidates), probe_index)
                )
            ]
        ] = True
    assert is_found.all() and len(probes.key_masks) == 24


def test_chain_filter_prunes_candidates_with_matching_keys():
    # The first probe starts at the least significant byte and excludes the third byte from its key.
    differences = np.array([1 << 16, 3 << 16, 7 << 40, 7 << 56, 15 << 56], np.uint64)
    assert Probes([0], 3).within_budgets(differences, np.zeros(5, int)).tolist() == [
        0,
        3,
    ]


@pytest.mark.parametrize(
    "distance, bucket_size", [(3, 2048), (3, 12), (1, 12), (5, 2048), (0, 12)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_size
):
    rng = random.Random(4)
    fingerprints = set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        variable_bits = rng.sample(range(64), 22)
        for _ in range(150):
            flipped_bits = rng.sample(variable_bits, rng.randint(0, 8))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = collect_rows(
            find_spanning_edges(fingerprints_df, distance, bucket_size)
        )
    assert connected_component_ids(fingerprints, edges) == connected_component_ids(
        fingerprints, similar_pairs
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_chunking_does_not_change_fingerprint(spark, monkeypatch, width):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 7)
    texts = ["", "One", "Ä  b", "   a        B  ", "a b\x1cc d"]
    texts += [generate_text(n, n) for n in range(1, 30)]
    docs = documents_from_texts(spark, texts)
    rows = docs.select("text", simhash.fingerprint(docs.text, width)).collect()
    assert all(
        value % 2**64 == expected_fingerprint(text, width) for text, value in rows
    )


def test_keeps_one_document_from_large_near_duplicate_group(spark, as_if_large):
    original = generate_text(0, 600)
    texts = [*(generate_text(n, 50) for n in range(1, 30)), *[original] * 40]
    texts += [f"{original} extra{n}" for n in range(60)]
    groups = expected_groups(dict(enumerate(texts)))
    deduplicated_df = simhash.drop_near_duplicates(documents_from_texts(spark, texts))
    assert row_multiset(deduplicated_df.select("doc_id")) == row_multiset(
        {(component_id,) for _, component_id in groups.values()}
    )
    assert len({component_id for _, component_id in groups.values()}) < 35


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, as_if_large):
    component_ids = [1, 1, 1, 1, None, None, 3, 3, 4, 4, 4, 7, 8, 9, -(2**63), 4]
    grouped_df = simhash.group_near_duplicates(odd_docs).select(
        "doc_id", "component_id"
    )
    assert row_multiset(grouped_df) == row_multiset(
        [
            (row[0], component_id)
            for row, component_id in zip(EDGE_CASE_ROWS, component_ids)
        ]
    )
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        [EDGE_CASE_ROWS[n][:2] for n in (0, 2, 4, 7, 8, 11, 12, 13, 14)]
    )
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_job_matches_brute_force_comparison(spark, sample_corpus):
    texts = dict(
        collect_rows(
            jobs.read_table(spark, sample_corpus, "documents")["doc_id", "text"]
        )
    )
    expected = [(doc_id, *group) for doc_id, group in expected_groups(texts).items()]
    assert row_multiset(
        jobs.near_duplicate_groups(spark, sample_corpus)
    ) == row_multiset(expected)
