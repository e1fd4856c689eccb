"""Test SimHash grouping against bit-by-bit reference fingerprints and brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
import re

import pytest
import xxhash

from clinlake.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.samples import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_df


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_and_groups_match_brute_force(spark):
    base_words = generate_text(1, 400).split()
    variants = [
        " ".join([*base_words[:index], "changed", *base_words[index + 1 :]])
        for index in range(0, 400, 10)
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "ÉCOLE a\x0bb\xa0c\x1cd",
        "école a b c d",
        "x " * 40_000 + "y",
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                variants[0].upper(),
                *(generate_text(seed, 50) for seed in range(2, 30)),
                *edge_cases,
            ],
            start=-5,
        )
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    actual = group_near_duplicates(
        make_documents_df(spark, list(texts.items())).repartition(3)
    ).collect()
    assert sorted(actual) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(3, 4096), (3, 16), (1, 4096), (6, 64)]
)
def test_fingerprint_index_preserves_connected_components(spark, distance, tile_size):
    rng = random.Random(distance)

    def flip_bits(value, count, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    centres = [rng.getrandbits(64) for _ in range(300)]
    neighbours = [
        flip_bits(centre, distance + index % 2) for index, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_bits(centres[0], rng.randint(1, 7), range(0, 64, 3)) for _ in range(400)
    ]
    fingerprints = {value - 2**63 for value in (*centres, *neighbours, *dense_cluster)}
    expected_edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges_df = link_fingerprints(
        make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints]),
        distance,
        tile_size,
    )
    assert reference_components(
        fingerprints, edges_df.collect()
    ) == reference_components(fingerprints, expected_edges)


def test_deduplication_keeps_one_complete_row_per_group(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    text_a, text_b, text_c = (generate_text(seed, 40) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (None, text_c),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "component"
    )
    groups = group_near_duplicates(documents_df).collect()
    assert sorted(str(row.component_id) for row in groups) == ["3"] * 5 + ["None"] * 2
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert (
        len(re.findall(r"Exchange .*_work", get_physical_plan(deduplicated_df))) == 2
    ), "one shuffle for each side of the join"
    assert sorted(
        (row.text, row.doc_id) for row in deduplicated_df.collect()
    ) == sorted([(text_a, 3), (text_b, 3), (text_c, None)])
    assert group_near_duplicates(documents_df.limit(0)).isEmpty()
