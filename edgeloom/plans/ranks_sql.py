"""DuckDB reference queries for ``edgeloom.plans.ranks``."""

from edgeloom.plans.inputs_sql import (
    ARTICLE_GRAPH,
    NETWORK_IDS,
    SOCIAL_GRAPH,
    VALUED_NETWORK,
)


def build_pagerank_cte(
    weight: str = "1", base: str = "1", dampings: str = "[0.925]"
) -> str:
    """Build CTEs that run 20 PageRank iterations over ``vertices`` and ``edges``.

    ``ranks`` holds the final scores and ``all_ranks`` holds the scores at every iteration.
    """
    return f"""
    shares AS (
        SELECT src, dst, {weight} / sum({weight}) OVER (PARTITION BY src) AS share
        FROM edges WHERE {weight} > 0),
    inflows AS (
        SELECT src, dst, share, 0 AS base FROM shares
        UNION ALL SELECT id, id, 0, {base} FROM vertices),
    iterated(damping, iteration, id, rank) AS (
        SELECT unnest({dampings})::DOUBLE, 0, id, {base}::DOUBLE FROM vertices
        UNION ALL
        SELECT damping, iteration + 1, dst, (1 - damping) * max(base) + damping * sum(rank * share)
        FROM iterated JOIN inflows ON src = id WHERE iteration < 20
        GROUP BY damping, iteration, dst),
    all_ranks AS (
        SELECT *, rank / avg(rank) OVER (PARTITION BY damping, iteration) AS pagerank
        FROM iterated),
    ranks AS (SELECT id, pagerank FROM all_ranks WHERE iteration = 20)"""


_ORDER_BY_RANK = "ORDER BY round(pagerank, 6) DESC, id"
_TOP_TEN = f"""
    top_ten AS (
        SELECT row_number() OVER ({_ORDER_BY_RANK}) AS position, *
        FROM ranks QUALIFY position <= 10)"""

TOP_ARTICLES = f"""
    WITH RECURSIVE {ARTICLE_GRAPH}, {build_pagerank_cte()}, {_TOP_TEN}
    SELECT position, id, title, pagerank FROM top_ten JOIN vertices USING (id)"""

ARTICLE_RANKS = f"""
    WITH RECURSIVE {ARTICLE_GRAPH}, {build_pagerank_cte()}
    SELECT id, title, pagerank FROM vertices JOIN ranks USING (id)"""

TOP_NETWORK_VERTICES = (
    f"WITH RECURSIVE {VALUED_NETWORK}, {build_pagerank_cte()}, {_TOP_TEN} FROM top_ten"
)

NETWORK_RANKS = f"WITH RECURSIVE {VALUED_NETWORK}, {build_pagerank_cte()} FROM ranks"

TOP_PARTS = f"""
    WITH RECURSIVE vertices AS (SELECT p_partkey AS id, p_name AS title FROM part),
    successions AS (
        SELECT l_partkey AS src, lead(l_partkey) OVER in_order AS dst
        FROM lineitem WHERE l_linenumber IS NOT NULL AND l_partkey IS NOT NULL
        WINDOW in_order AS (PARTITION BY l_orderkey ORDER BY l_linenumber, l_partkey)),
    edges AS (
        SELECT * FROM successions
        WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices)),
    {build_pagerank_cte()}, {_TOP_TEN}
    SELECT position, id, title, pagerank FROM top_ten JOIN vertices USING (id)"""

TOP_ARTICLES_BY_SETTING = f"""
    WITH RECURSIVE {ARTICLE_GRAPH}, {build_pagerank_cte(dampings="[0.85, 0.925]")}
    SELECT (damping * 1000)::BIGINT AS damping_permille, iteration::BIGINT AS rounds,
           row_number() OVER (PARTITION BY damping, iteration {_ORDER_BY_RANK}) AS position,
           id, pagerank
    FROM all_ranks WHERE iteration IN (10, 15, 20) QUALIFY position <= 10"""

PERSONALIZED_RANKS = f"""
    WITH RECURSIVE {NETWORK_IDS},
    vertices AS (SELECT id, (id IN (SELECT id FROM net_sources))::INT AS home FROM network_ids),
    edges AS (SELECT * FROM net_edges), {build_pagerank_cte(base="home")}
    SELECT id, pagerank / count(*) OVER () AS pagerank FROM ranks"""

WEIGHTED_RANKS = (
    f"WITH RECURSIVE {VALUED_NETWORK}, {build_pagerank_cte(weight='weight')} FROM ranks"
)

TOP_PERSONS_BY_AGE_BAND = f"""
    WITH RECURSIVE {SOCIAL_GRAPH}, {build_pagerank_cte()}
    SELECT CASE WHEN age >= 0 THEN age // 10 * 10 ELSE -1 END::BIGINT AS age_band,
           row_number() OVER (PARTITION BY age_band {_ORDER_BY_RANK}) AS position, id, name, pagerank
    FROM vertices JOIN ranks USING (id) QUALIFY position <= 10"""

LARGEST_FLOWS = f"""
    WITH RECURSIVE {ARTICLE_GRAPH}, {build_pagerank_cte()}, {_TOP_TEN},
    flows AS (
        SELECT dst AS target, src AS contributor, sum(pagerank * share) AS flow
        FROM shares JOIN ranks ON id = src WHERE dst IN (SELECT id FROM top_ten) GROUP BY dst, src)
    SELECT target, contributor,
           row_number() OVER (PARTITION BY target ORDER BY round(flow, 6) DESC, contributor)
               AS position,
           flow
    FROM flows QUALIFY position <= 10"""

HUBS_AND_AUTHORITIES = f"""
    WITH RECURSIVE {ARTICLE_GRAPH},
    flows AS (SELECT 0 AS turn, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges),
    scores(step, id, score) AS (
        SELECT 0, id, 1::DOUBLE FROM vertices
        UNION ALL
        SELECT step + 1, dst, sum(score) FROM scores JOIN flows ON src = id AND turn = step % 2
        WHERE step < 40 GROUP BY step, dst),
    scaled AS (
        SELECT step, id, (SELECT count(*) FROM vertices)
               * score / sum(score) OVER (PARTITION BY step) AS score
        FROM scores)
    SELECT id, coalesce(max(score) FILTER (step = 40), 0) AS hub,
           coalesce(max(score) FILTER (step = 39), 0) AS authority
    FROM scaled GROUP BY id"""
