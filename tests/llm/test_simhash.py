from itertools import combinations

import numpy as np
import xxhash

from roadpulse.llm import golay
from roadpulse.llm.queries import simhash_near_duplicates
from roadpulse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_simhash_dedup(texts):
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = corpus.find_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
        for doc_id, root in components.items()
    ]


def test_fingerprints_within_hamming_distance_three_share_lsh_key():
    bits = [1 << bit for bit in range(64)]
    error_masks = np.array(
        [sum(flipped) for n in range(4) for flipped in combinations(bits, n)], np.uint64
    )
    fingerprints = np.random.default_rng(12).integers(
        2**64, size=len(error_masks), dtype=np.uint64
    )
    row_indices, keys = golay.lsh_keys(
        np.column_stack([fingerprints, fingerprints ^ error_masks]).ravel()
    )
    order = np.lexsort((keys, row_indices // 2))
    pair_ids = row_indices[order] // 2
    keys = keys[order]
    is_shared = (pair_ids[1:] == pair_ids[:-1]) & (keys[1:] == keys[:-1])
    assert len(np.unique(pair_ids[1:][is_shared])) == len(error_masks)
    assert np.bincount(row_indices).max() <= 46


def test_lsh_keys_of_random_fingerprints_rarely_collide():
    fingerprints = np.random.default_rng(13).integers(
        2**64, size=20_000, dtype=np.uint64
    )
    _, keys = golay.lsh_keys(fingerprints)
    assert len(keys) - len(np.unique(keys)) < 100


def test_groups_match_brute_force_with_hot_keys(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "a b c " * 70_000,
        generate_text(1, 70_000),
    ]
    texts += [
        f"{generate_text(n % 3, 300)} {generate_text(n, n % 7)}" for n in range(300)
    ] + [generate_text(9, 50)] * 150
    documents = with_conflicting_columns(
        make_documents_df(spark, texts), "node", "fingerprint"
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents, block_rows=4)
    ) == brute_force_simhash_dedup(texts)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts = [generate_text(1, 30)] * 3 + [
        generate_text(2, 30),
        generate_text(3, 30),
        None,
        "",
    ]
    documents = make_documents_df(spark, texts, ids=[None, 4, 4, 4, None, 8, 7])
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents, "document", "copy")
    )
    expected = {(4, texts[0]), (4, texts[3]), (None, texts[4]), (7, "")}
    assert set(collect_sorted_rows(deduplicated, "doc_id", "text")) == expected
    assert collect_sorted_rows(deduplicated, "copy") == [("mine",)] * 4


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_documents):
    expected = brute_force_simhash_dedup([row["text"] for row in sample_documents])
    assert collect_sorted_rows(simhash_near_duplicates(spark, sample_dir)) == expected
