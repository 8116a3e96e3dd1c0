import random

from careledger.operators.graphs import connected_components, find_paths_to_roots


def test_paths_to_roots_match_sequential_traversal(spark):
    rng = random.Random(0)
    parents = {node: node - 1 for node in range(1, 70)} | {0: None}
    parents |= {100: 101, 101: 102, 102: 100, 103: 102, 104: 103, 110: 110, 120: 999}
    parents |= {node: rng.choice([*parents, None]) for node in range(200, 300)}
    weights = {node: rng.randrange(-50, 50) for node in parents}

    def traverse_to_root(node):
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return None, None, None
            path.append(parents[path[-1]])
        return path[-1], len(path) - 1, sum(map(weights.get, path))

    rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    actual = find_paths_to_roots(
        spark.createDataFrame(rows, "node long, parent long, weight long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, *traverse_to_root(node)) for node in parents
    )


def test_connected_components_match_sequential_set_union(spark):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(500, leaf) for leaf in range(400, 600)]
    random_edges = [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:5]

    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)

    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert len(labels) == len(expected)
    assert {
        node: frozenset(n for n, c in labels if c == component)
        for node, component in labels
    } == expected
    assert all(component in expected[node] for node, component in labels)
