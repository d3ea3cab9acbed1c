"""DuckDB reference queries for ``edgeloom.plans.paths``.

These queries require that no negative cycle is reachable from a source.
"""

from edgeloom.plans.inputs_sql import ARTICLE_GRAPH, MAIN_SOURCE, NETWORK_IDS

_REVERSED_EDGES = "(SELECT dst AS src, src AS dst, weight FROM net_edges)"


def build_shortest_paths_cte(
    cte_name: str, edges: str = "net_edges", sources: str = MAIN_SOURCE
) -> str:
    """Build a CTE of the shortest paths from each source as ``(source, id, dist, hops, pred)``."""
    return f"""
    {cte_name}(source, id, dist, hops, pred) USING KEY (source, id) AS (
        SELECT id, id, 0::BIGINT, 0::BIGINT, nullif(id, id) FROM {sources}
        UNION ALL
        SELECT a.source, e.dst, min(a.dist + e.weight), min(a.hops) + 1,
               arg_min(e.src, (a.dist + e.weight, e.src))
        FROM {cte_name} a JOIN {edges} e ON e.src = a.id
        LEFT JOIN recurring.{cte_name} b ON b.source = a.source AND b.id = e.dst
        WHERE e.weight IS NOT NULL AND (b.dist IS NULL OR a.dist + e.weight < b.dist)
        GROUP BY a.source, e.dst)"""


def _build_walks_cte(separator: str) -> str:
    """Build the ``walks`` CTE: the paths in ``tree``, labelled using ``names(id, label)``."""
    return f"""
    walks(source, id, path) AS (
        SELECT source, id, label FROM tree JOIN names USING (id) WHERE pred IS NULL
        UNION ALL
        SELECT tree.source, tree.id, path || '{separator}' || label
        FROM walks JOIN tree ON tree.source = walks.source AND tree.pred = walks.id
        JOIN names ON names.id = tree.id)"""


_TREE = build_shortest_paths_cte("tree")
_TREES = build_shortest_paths_cte("tree", sources="net_sources")
_NAMES = f"""{NETWORK_IDS},
    names AS (
        SELECT id, coalesce(label, id::VARCHAR) AS label
        FROM network_ids LEFT JOIN net_labels USING (id))"""
_NEAREST = f"""{_TREES},
    nearest AS (
        SELECT id, first(source ORDER BY dist, source) AS source, min(dist) AS dist
        FROM tree GROUP BY id)"""

DISTANCES = f"WITH RECURSIVE {_TREE} SELECT id, dist FROM tree"

PATH_TREE = f"WITH RECURSIVE {_TREE} SELECT id, dist, hops, pred FROM tree"

DISTANCE_REPORT = f"""
    WITH RECURSIVE {_TREE}, {_NAMES}
    SELECT b.id, b.label, dist,
           'Minimum cost to get from ' || a.label || ' to ' || b.label || ' is ' || dist AS line
    FROM names b LEFT JOIN tree ON tree.id = b.id LEFT JOIN names a ON a.id = source"""

PATH_REPORT = f"""
    WITH RECURSIVE {_TREE}, {_NAMES}, {_build_walks_cte(", ")}
    SELECT b.id, dist, pred, 'Minimum cost to get from ' || a.label || ' to ' || b.label
           || ' is [' || path || '] with cost ' || dist AS line
    FROM names b LEFT JOIN tree ON tree.id = b.id LEFT JOIN walks ON walks.id = b.id
    LEFT JOIN names a ON a.id = tree.source"""

FULL_PATH_TREE = f"""
    WITH RECURSIVE {_TREE}, {NETWORK_IDS}
    SELECT id, dist, pred, hops FROM network_ids LEFT JOIN tree USING (id)"""

EXPANDED_POINTERS = """
    WITH RECURSIVE forest AS (
        SELECT id, parent, coalesce(label, id::VARCHAR) AS label
        FROM net_parents LEFT JOIN net_labels USING (id)),
    walks(id, root, hops, path) AS (
        SELECT id, id, 0::BIGINT, label FROM forest WHERE parent IS NULL
        UNION ALL
        SELECT forest.id, root, hops + 1, path || ', ' || label
        FROM walks JOIN forest ON parent = walks.id)
    SELECT id, root, hops, path FROM net_parents LEFT JOIN walks USING (id)"""

NEAREST_SOURCES = f"""
    WITH RECURSIVE {_NEAREST}, {NETWORK_IDS}
    SELECT id, source, dist FROM network_ids LEFT JOIN nearest USING (id)"""

NEAREST_SOURCE_LINES = f"""
    WITH RECURSIVE {_NEAREST}, {_NAMES}
    SELECT b.id,
           'Minimum cost to get from ' || a.label || ' to ' || b.label || ' is ' || dist AS line
    FROM nearest n JOIN names a ON a.id = n.source JOIN names b ON b.id = n.id"""

DISTANCE_TABLE = f"WITH RECURSIVE {_TREES} SELECT source, id, dist, hops FROM tree"

ROUND_TRIP_COSTS = f"""
    WITH RECURSIVE {_TREE}, {build_shortest_paths_cte("back", _REVERSED_EDGES)}, {NETWORK_IDS}
    SELECT id, tree.dist AS dist_out, back.dist AS dist_back, tree.dist + back.dist AS round_trip
    FROM network_ids LEFT JOIN tree USING (id) LEFT JOIN back USING (id)"""

HOP_LIMITED_DISTANCES = f"""
    WITH RECURSIVE routes(id, dist, hops) AS (
        SELECT id, 0::BIGINT, 0::BIGINT FROM {MAIN_SOURCE}
        UNION ALL
        SELECT dst, min(dist + weight), hops + 1 FROM routes JOIN net_edges ON src = id
        WHERE hops < 4 AND weight IS NOT NULL GROUP BY dst, hops)
    SELECT id, min(dist) AS dist, first(hops ORDER BY dist, hops) AS hops FROM routes GROUP BY id"""

REQUESTED_ROUTES = f"""
    WITH RECURSIVE {_TREES},
    names AS (SELECT DISTINCT id, id::VARCHAR AS label FROM tree), {_build_walks_cte(">")}
    SELECT request_id,
           CASE WHEN src IS NULL OR dst IS NULL THEN 'invalid'
                WHEN src NOT IN (SELECT id FROM net_sources) THEN 'unserved'
                WHEN dist IS NULL THEN 'unreachable' ELSE 'ok' END AS status,
           dist AS cost, path
    FROM route_requests
    LEFT JOIN (SELECT * FROM tree JOIN walks USING (source, id)) ON source = src AND id = dst"""

COSTS_VIA_SOURCES = f"""
    WITH RECURSIVE {_TREES}, {build_shortest_paths_cte("back", _REVERSED_EDGES, "net_sources")},
    routes AS (
        SELECT request_id, back.dist + tree.dist AS total, tree.source
        FROM route_requests JOIN back ON back.id = src
        LEFT JOIN tree ON tree.id = dst AND tree.source = back.source)
    SELECT request_id, min(total) AS cost, first(source ORDER BY total, source) AS via
    FROM route_requests LEFT JOIN routes USING (request_id) GROUP BY request_id"""

CLICK_PATHS = f"""
    WITH RECURSIVE {ARTICLE_GRAPH},
    most_linked AS (
        SELECT id FROM vertices LEFT JOIN edges ON dst = id
        GROUP BY id ORDER BY count(src) DESC, id LIMIT 1),
    clicks AS (SELECT src, dst, 1 AS weight FROM edges),
    {build_shortest_paths_cte("tree", "clicks", "most_linked")},
    names AS (SELECT id, title AS label FROM vertices), {_build_walks_cte(", ")}
    SELECT id, hops, pred, path
    FROM vertices LEFT JOIN tree USING (id) LEFT JOIN walks USING (id)"""

TREE_EDGE_LOADS = f"""
    WITH RECURSIVE {_TREE},
    passages(id) AS (
        SELECT id FROM tree UNION ALL SELECT pred FROM passages JOIN tree USING (id)),
    loads AS (SELECT id, count(*) AS destinations FROM passages GROUP BY id)
    SELECT src, dst, min(weight) AS weight, destinations
    FROM tree JOIN loads USING (id) JOIN net_edges ON src = pred AND dst = id
    GROUP BY src, dst, destinations"""

OUTAGE_IMPACT = f"""
    WITH RECURSIVE {_TREE},
    hub AS (
        SELECT src FROM net_edges WHERE src NOT IN {MAIN_SOURCE}
        GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
    surviving AS (SELECT * FROM net_edges WHERE src NOT IN (FROM hub) AND dst NOT IN (FROM hub)),
    {build_shortest_paths_cte("outage", "surviving")}
    SELECT id, tree.dist, outage.dist AS outage_dist
    FROM tree LEFT JOIN outage USING (id) WHERE tree.dist IS DISTINCT FROM outage.dist"""

WIDEST_PATHS = f"""
    WITH RECURSIVE widths(id, width) USING KEY (id) AS (
        SELECT id, 2147483647 FROM {MAIN_SOURCE}
        UNION ALL
        SELECT dst, max(least(a.width, weight))
        FROM widths a JOIN net_edges ON src = a.id LEFT JOIN recurring.widths b ON b.id = dst
        WHERE weight > 0 AND least(a.width, weight) > coalesce(b.width, 0) GROUP BY dst)
    SELECT * FROM widths WHERE id NOT IN {MAIN_SOURCE}"""
