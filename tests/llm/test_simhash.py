import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    FRAGMENTED_EXECUTION_CONF,
    documents,
    generate_text,
    read_rows,
    sorted_rows,
)
from tests.support import settings
from tillwise.llm import components, queries, simhash


def expected_groups(rows, radius=3):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    groups = brute_force.connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= radius
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), value in zip(rows, fingerprints)
            if value in groups[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    groups = expected_groups(read_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_groups_edge_case_rows_by_text(spark):
    actual = simhash.find_near_duplicate_groups(
        documents(spark, EDGE_CASE_ROWS)
    ).collect()
    unsigned = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ]
    assert sorted_rows(unsigned) == sorted_rows(expected_groups(EDGE_CASE_ROWS))


def test_keeps_exactly_one_row_per_group(spark):
    original = generate_text(7, 4000)
    rows = [
        *EDGE_CASE_ROWS,
        (21, original),
        (20, original + " more"),
        *[(22, "same row")] * 30,
    ]
    docs = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [1, 4, 6, 7, None, None, 8, -(2**63), 2**63 - 1, 9, 10, 11, 20, 22]
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        zip(expected_ids)
    )


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_preserves_connectivity_across_zones_and_tiles(spark, radius):
    """Random walks produce long chains, and a dense cluster around one value overflows its tiles."""
    rng = random.Random(radius)
    values = {0, 2**63, 2**64 - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            values.add(value)
    values |= {sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(150)}
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(zip(signed), "fingerprint long").coalesce(2)
    config = simhash.SimHash(radius=radius, zone_size=100, tile_size=16)
    edges = set(
        map(
            frozenset,
            simhash.find_near_duplicate_edges(fingerprints_df, config).collect(),
        )
    )
    assert brute_force.connected_components(
        signed, lambda a, b: {a, b} in edges
    ) == brute_force.connected_components(
        signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius
    )


@pytest.mark.parametrize(
    "fingerprints, count", [(10**9, 4), (10**11, 10), (10**13, 20)]
)
def test_masks_widen_with_corpus_size_and_tolerate_any_three_bit_flips(
    fingerprints, count
):
    num_zones = fingerprints // simhash.SimHash.zone_size
    masks = simhash.build_zone_masks(3, num_zones)
    assert len(masks) == count and all(
        2 ** mask.bit_count() >= num_zones for mask in masks
    )
    for flipped_bits in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_preserves_connectivity_with_wider_masks(spark):
    rng, values = random.Random(0), set()
    for _ in range(130):
        value = rng.getrandbits(64)
        flipped_bits = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([10, 11]))
        )
        values |= {value, value ^ flipped_bits}
    assert len(simhash.build_zone_masks(10, len(values))) == 66
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(zip(signed), "fingerprint long").coalesce(2)
    config = simhash.SimHash(radius=10, zone_size=1)
    edges = set(
        map(
            frozenset,
            simhash.find_near_duplicate_edges(fingerprints_df, config).collect(),
        )
    )
    assert brute_force.connected_components(
        signed, lambda a, b: {a, b} in edges
    ) == brute_force.connected_components(
        signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 10
    )


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(1000, 1040), 40)
    pairs = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(-50, 300))]
    edges_df = spark.createDataFrame(
        [(max(p), min(p)) for p in pairs], "node long, root long"
    )
    with settings(spark, FRAGMENTED_EXECUTION_CONF):
        roots = components.component_roots(edges_df.coalesce(2)).collect()
    expected = {node: -50 if node < 1000 else 1000 for pair in pairs for node in pair}
    assert sorted(roots) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_rejects_out_of_range_radius():
    with pytest.raises(ValueError):
        simhash.SimHash(radius=64)
