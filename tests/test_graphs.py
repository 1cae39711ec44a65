"""Check forests and connected components against naive traversals. Tiny chunks force several levels of contraction."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.distributed.chunks import label_components, link_pieces, per_chunk
from ledgerlens.distributed.components import connected_components
from ledgerlens.distributed.forest import block_node, build_forest
from tests.rows import make_local_df, values


def find_path_to_root(parents: dict[int, int | None], node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents:
        path.append(parents[path[-1]])
    return path


def label_connected_components(edges: list[tuple[str, str]]) -> dict[str, str]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return {node: min(component) for node, component in components.items()}


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=8), st.integers(1, 7))
def test_batches_are_regrouped_into_full_chunks(sizes, chunk_rows):
    numbers = iter(range(sum(sizes)))
    batches = [
        pa.record_batch(
            {"n": pa.array([next(numbers) for _ in range(size)], pa.int64())}
        )
        for size in sizes
    ]
    chunks = [
        chunk["n"].to_pylist()
        for chunk in per_chunk(lambda chunk: chunk, chunk_rows, iter(batches))
    ]
    assert chunks == [
        list(range(sum(sizes)))[start : start + chunk_rows]
        for start in range(0, sum(sizes), chunk_rows)
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.text("ab￿𝄞", max_size=2)] * 2), min_size=1, max_size=25))
def test_label_components_uses_minimum_node_as_label(edges):
    labels = label_components(
        pa.record_batch(
            dict(zip("ab", map(list, zip(*edges, strict=True)), strict=True))
        )
    )
    assert dict(
        zip(*labels.to_pydict().values(), strict=True)
    ) == label_connected_components(edges)


@settings(deadline=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=30))
def test_link_pieces_computes_head_depth_and_descendants_per_node(steps):
    parents = {node: node - step for node, step in enumerate(steps)}
    edges = [
        {
            "node": {"position": node, "hash": "x"},
            "parent": {"position": parent, "hash": "x"},
            "hops": 2,
        }
        for node, parent in parents.items()
    ]
    rows = link_pieces(pa.RecordBatch.from_pylist(edges)).to_pylist()
    for node, row in enumerate(rows):
        path = find_path_to_root(parents, node)
        assert (row["head"]["position"], row["depth"]) == (
            path[-1],
            2 * (len(path) - 1),
        )
        same_subtree = (other for other in rows if other["head"] == row["head"])
        ancestors = (
            other["node"]
            for other in same_subtree
            if other["place"] <= row["place"] <= other["last_place"]
        )
        assert [ancestor["position"] for ancestor in ancestors] == sorted(path)


FORESTS = {
    "one long chain with stubs": {
        node: node - 1 - (node % 9 == 1) for node in range(700)
    },
    "a hub and interleaved chains": {
        node: 0 if node % 3 == 0 else node - 30 for node in range(1, 240)
    }
    | {0: None},
}


@pytest.mark.parametrize("shape", FORESTS)
def test_roots_depths_and_paths_are_independent_of_chunking(strained, shape):
    parents = FORESTS[shape]
    edges_df = make_local_df(
        strained,
        "n bigint, p bigint, h string",
        [(n, p, "x") for n, p in parents.items()],
    )
    forest = build_forest(
        edges_df.select(
            block_node("n", "h").alias("node"), block_node("p", "h").alias("parent")
        )
    )
    paths = {node: find_path_to_root(parents, node) for node in parents}
    targets = {
        paths[node][-1]: node for node in sorted(parents) if node % 7 == 3
    }.values()
    path_nodes = {node for target in targets for node in paths[target]}

    paths_df = forest.paths_to(
        edges_df.filter(edges_df.n.isin(*targets)).select(
            block_node("n", "h").alias("node")
        )
    )
    assert forest.coarser.coarser is not None
    assert values(paths_df, "node.position", "root.position", "depth", "on_path") == [
        (node, path[-1], len(path) - 1, node in path_nodes)
        for node, path in sorted(paths.items())
    ]


def test_connected_components_are_independent_of_chunking(strained):
    rng = Random(4)
    path = [f"p{number}" for number in rng.sample(range(1000), 150)]
    edges = [
        *zip(path, path[1:], strict=False),
        *(("hub", f"s{number}") for number in range(100)),
        ("alone", "alone"),
    ]
    edges += [(f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(50)]
    rng.shuffle(edges)
    labels_df = connected_components(
        make_local_df(strained, "a string, b string", edges * 2)
    )
    assert values(labels_df, "node", "label") == sorted(
        label_connected_components(edges).items()
    )
