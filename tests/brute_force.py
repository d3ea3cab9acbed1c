"""Pure Python reference implementations, written for clarity and only suitable for small graphs."""

import random
from collections import Counter, defaultdict


def generate_random_pairs(seed, vertices, num_edges):
    """Generate random edges over ``range(vertices)``, allowing duplicates and self-loops."""
    rng = random.Random(seed)
    return [
        (rng.randrange(vertices), rng.randrange(vertices)) for _ in range(num_edges)
    ]


def generate_weighted_edges(seed, vertices, num_edges):
    """Generate random edges with tied, null, zero and negative weights, but no negative cycle."""
    rng, edges = random.Random(seed), []
    for src, dst in generate_random_pairs(seed, vertices, num_edges):
        has_weight = rng.random() < 0.95
        edges.append(
            (src, dst, rng.randrange(4) + src % 3 - dst % 3 if has_weight else None)
        )
    return edges


def build_adjacency(pairs):
    adjacency = defaultdict(set)
    for src, dst, *_ in pairs:
        adjacency[src].add(dst)
    return adjacency


def build_undirected_adjacency(pairs):
    return build_adjacency(
        edge for a, b in pairs if a != b for edge in ((a, b), (b, a))
    )


def compute_hop_counts(source, adjacency):
    hops, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbor in adjacency[vertex]:
            if neighbor not in hops:
                hops[neighbor] = hops[vertex] + 1
                queue.append(neighbor)
    return hops


def compute_shortest_path_tree(edges, source):
    """Return ``{id: (dist, hops, pred)}`` by relaxing edges until convergence."""
    best = {source: (0, 0, None)}
    valid_edges = [edge for edge in edges if edge[2] is not None]
    changed = True
    while changed:
        changed = False
        for src, dst, weight in valid_edges:
            if src in best:
                candidate = (best[src][0] + weight, best[src][1] + 1, src)
                if dst not in best or candidate < best[dst]:
                    best[dst], changed = candidate, True
    return best


def compute_distances(edges, source):
    return {
        vertex: dist
        for vertex, (dist, _, _) in compute_shortest_path_tree(edges, source).items()
    }


def pagerank(vertices, pairs, damping=0.925, iterations=20):
    out_degree = Counter(src for src, _ in pairs)
    ranks = dict.fromkeys(vertices, 1.0)
    for _ in range(iterations):
        contributions = Counter()
        for src, dst in pairs:
            contributions[dst] += ranks[src] / out_degree[src]
        ranks = {
            vertex: 1 - damping + damping * contributions[vertex] for vertex in ranks
        }
    scale = len(ranks) / sum(ranks.values())
    return {vertex: rank * scale for vertex, rank in ranks.items()}


def find_strong_components(vertices, pairs):
    """Return ``{id: (smallest id, size)}`` for each vertex's strongly connected component."""
    adjacency = build_adjacency(pairs)
    reachable = {vertex: compute_hop_counts(vertex, adjacency) for vertex in vertices}
    components = {u: [v for v in reachable[u] if u in reachable[v]] for u in vertices}
    return {
        vertex: (min(members), len(members)) for vertex, members in components.items()
    }


def faulty_components(edges):
    """Return ``{id: component}`` for strongly connected components with a negative cycle."""
    valid_edges = [edge for edge in edges if edge[2] is not None]
    component = find_strong_components(
        {vertex for edge in valid_edges for vertex in edge[:2]}, valid_edges
    )
    internal_edges = [
        edge for edge in valid_edges if component[edge[0]] == component[edge[1]]
    ]
    cost, unconverged = dict.fromkeys(component, 0), set()
    for _ in range(len(component) + 1):
        unconverged = set()
        for src, dst, weight in internal_edges:
            if cost[src] + weight < cost[dst]:
                cost[dst] = cost[src] + weight
                unconverged.add(component[dst])
    return {
        vertex: label[0] for vertex, label in component.items() if label in unconverged
    }


def compute_betweenness(pairs, sources):
    """Compute betweenness, counting shortest paths via a vertex as paths in times paths out."""
    adjacency = build_adjacency(pairs)

    def count_shortest_paths(source):
        hops = compute_hop_counts(source, adjacency)
        counts = Counter({source: 1})
        for vertex in hops:
            for neighbor in adjacency[vertex]:
                counts[neighbor] += counts[vertex] * (
                    hops[neighbor] == hops[vertex] + 1
                )
        return hops, counts

    scores = Counter()
    for source in sources:
        hops, counts = count_shortest_paths(source)
        for via in hops.keys() - {source}:
            via_hops, via_counts = count_shortest_paths(via)
            for target in via_hops.keys() - {via}:
                if hops[via] + via_hops[target] == hops[target]:
                    scores[via] += counts[via] * via_counts[target] / counts[target]
    return scores


def core_numbers(vertices, pairs):
    """Return ``{id: (degree, core)}`` by repeatedly removing the minimum-degree vertex."""
    adjacency = build_undirected_adjacency(pairs)
    remaining = set(vertices)
    cores = {}
    core = 0
    while remaining:
        vertex = min(
            remaining, key=lambda candidate: len(adjacency[candidate] & remaining)
        )
        core = max(core, len(adjacency[vertex] & remaining))
        cores[vertex] = (len(adjacency[vertex]), core)
        remaining.remove(vertex)
    return cores


def count_two_hop_paths(pairs):
    """Return ``{(src, dst): path count}`` for pairs of distinct vertices with no direct edge."""
    adjacency = build_adjacency(pairs)
    endpoints = ((src, dst) for src, via in set(pairs) for dst in adjacency[via])
    return Counter(
        (src, dst) for src, dst in endpoints if src != dst and dst not in adjacency[src]
    )


def rank_top_k_per_source(scores, k):
    """Return ``{(src, dst): rank}`` for the top ``k`` scores per ``src``."""
    counts, ranks = Counter(), {}
    for src, dst in sorted(scores, key=lambda pair: (-scores[pair], pair[1])):
        counts[src] += 1
        if counts[src] <= k:
            ranks[src, dst] = counts[src]
    return ranks


def compute_dependency_layers(vertices, pairs):
    """Return ``{id: (component, layer)}``, with every cross-component edge going to a higher layer."""
    component = {
        vertex: label
        for vertex, (label, _) in find_strong_components(vertices, pairs).items()
    }
    dag_edges = {
        (component[a], component[b]) for a, b in pairs if component[a] != component[b]
    }
    layers = Counter()
    while violations := [
        (src, dst) for src, dst in dag_edges if layers[dst] <= layers[src]
    ]:
        for src, dst in violations:
            layers[dst] = max(layers[dst], layers[src] + 1)
    return {vertex: (label, layers[label]) for vertex, label in component.items()}


def compute_spanning_forest(edges):
    """Return minimum spanning forest rows ``(id_a, id_b, weight, tree)`` using Kruskal's algorithm."""
    sorted_edges = sorted(
        (weight, min(a, b), max(a, b)) for a, b, weight in edges if weight is not None
    )
    tree_ids, forest_edges = {
        vertex: vertex for _, *endpoints in sorted_edges for vertex in endpoints
    }, []
    for weight, a, b in sorted_edges:
        if tree_ids[a] != tree_ids[b]:
            new_id, old_id = sorted((tree_ids[a], tree_ids[b]))
            tree_ids = {
                vertex: new_id if label == old_id else label
                for vertex, label in tree_ids.items()
            }
            forest_edges.append((a, b, weight))
    return [(*edge, tree_ids[edge[0]]) for edge in forest_edges]


def cut_vertices(pairs):
    """Return ``{id: (pieces, cut_off)}`` for articulation points by removing each vertex in turn."""
    adjacency = build_undirected_adjacency(pairs)
    results = {}
    for vertex in list(adjacency):
        neighbors, adjacency[vertex], visited, sizes = (
            adjacency[vertex],
            set(),
            set(),
            [],
        )
        for start in neighbors:
            if start not in visited:
                reachable = compute_hop_counts(start, adjacency)
                visited.update(reachable)
                sizes.append(len(reachable) - 1)
        adjacency[vertex] = neighbors
        if len(sizes) > 1:
            results[vertex] = len(sizes), sum(sizes) - max(sizes)
    return results


def find_alternative_routes(edges, source):
    """Return ``(id, position, first_hop, cost, path of ids)`` rows, using one search per first hop."""
    candidates = defaultdict(list)
    for hop in build_adjacency(edges)[source] - {source}:
        allowed_edges = [
            e for e in edges if e[1] != source and (e[0] != source or e[1] == hop)
        ]
        tree = compute_shortest_path_tree(allowed_edges, source)
        for vertex in tree.keys() - {source}:
            path = [vertex]
            while path[0] != source:
                path.insert(0, tree[path[0]][2])
            candidates[vertex].append((*tree[vertex][:2], hop, path))
    return [
        (vertex, position, hop, cost, path)
        for vertex, routes in candidates.items()
        for position, (cost, _, hop, path) in enumerate(sorted(routes)[:2], 1)
    ]
