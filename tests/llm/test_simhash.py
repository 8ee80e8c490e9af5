from __future__ import annotations

import random
import re
from itertools import combinations
from unittest import mock

import pytest
import xxhash

from starloom.llm import simhash
from starloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.support import (
    sorted_rows,
    make_documents,
    random_text,
    with_conflicting_columns,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_simhash(spark, size):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "a b c d",
        " A\x0bb\x0c\rc  ",
        "É\xa0é \x1cx\x85y z",
        "x y " * 9,
    ]
    rows = list(enumerate([*texts, random_text(random.Random(1), 80_000)]))
    actual = with_fingerprints(make_documents(spark, rows), size, ["doc_id"]).collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, reference_simhash(text, size)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("distance", "page_size"), [(3, 256), (3, 4), (5, 16), (0, 256)]
)
def test_hamming_edges_yield_same_components_as_all_near_pairs(
    spark, spread_out, distance, page_size
):
    rng, fingerprints = random.Random(distance), {0, (1 << 64) - 1}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(value)
    fingerprints |= {rng.getrandbits(18) << 40 | 12345 for _ in range(250)}
    fingerprints = sorted(map(signed, fingerprints))

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance, page_size).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, reference_near_pairs(fingerprints, distance)
    )


def test_dense_component_yields_far_fewer_edges_than_pairs(spark):
    edges = find_hamming_edges(spark.range(1024).toDF("fingerprint"), 3).collect()
    assert set(reference_connected_components(range(1024), edges).values()) == {0}
    assert len(edges) < len(reference_near_pairs(range(1024), 3)) / 10


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(900, None), (901, ""), (902, " ")]
    for cluster in range(12):
        words = random_text(rng, 400).split()
        for variant in range(6):
            rows.append((variant * 50 + cluster, " ".join(words)))
            words[rng.randrange(400)] = "changed"
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    components = reference_connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if reference_near_pairs(map(fingerprints.get, pair), 3)
        ],
    )
    assert 13 <= len(set(components.values())) < len(set(fingerprints.values()))

    actual = near_duplicate_groups(make_documents(spark, rows)).collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in fingerprints
    )
    assert {
        row.doc_id
        for row in drop_near_duplicates(make_documents(spark, rows)).collect()
    } == set(components.values())


def capture_link_plan(operator, spark, capsys) -> str:
    """Run the operator on a small input and return the physical plan of its fingerprint edges."""
    with mock.patch.object(
        simhash, "connected_components", wraps=simhash.connected_components
    ) as components_spy:
        operator(make_documents(spark, [(1, "a b c"), (2, "d e f")]))
    components_spy.call_args.args[0].explain()
    return capsys.readouterr().out


def test_drop_near_duplicates_does_not_broadcast_probes(spark, capsys):
    plan = capture_link_plan(drop_near_duplicates, spark, capsys)
    assert "Generate explode" in plan and "Broadcast" not in plan


def test_near_duplicate_groups_does_not_broadcast_probes(spark, capsys):
    plan = capture_link_plan(near_duplicate_groups, spark, capsys)
    assert "Generate explode" in plan and "Broadcast" not in plan


def test_fingerprints_and_component_labels_are_never_broadcast(spark, capsys):
    near_duplicate_groups(make_documents(spark, [(1, "a b c"), (2, "d e f")])).explain()
    simhash.connected_components(
        spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "a long, b long")
    ).explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a b c"),
        (4, "a b c"),
        (4, "a b c"),
        (4, "other words here"),
        (None, "no id at all"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    groups = near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    assert sorted_rows(groups) == sorted_rows(
        [(None, 4), (4, 4), (4, 4), (4, 4), (None, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(row[:2] for row in deduplicated_df.collect()) == sorted_rows(
        rows[2:]
    )


def test_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        near_duplicate_groups(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )
