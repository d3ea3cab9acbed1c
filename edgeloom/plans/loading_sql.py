"""DuckDB SQL equivalents of the queries in ``edgeloom.plans.loading``."""

from edgeloom.plans.inputs_sql import ARTICLE_GRAPH, SOCIAL_GRAPH, SPLIT_LINES

PARSED_ARTICLES = f"WITH {SPLIT_LINES} SELECT id, title FROM raw_articles"

PARSED_LINKS = f"WITH {SPLIT_LINES} SELECT src, dst FROM raw_links"

LINE_OUTCOMES = f"""
    WITH {ARTICLE_GRAPH}
    SELECT 'articles' AS dataset, 'no_tab' AS outcome, count(*) AS line_count
    FROM article_lines WHERE NOT contains(line, chr(9))
    UNION ALL SELECT 'articles', 'repeated_id', count(*) - count(DISTINCT id) FROM raw_articles
    UNION ALL SELECT 'articles', 'loaded', count(*) FROM vertices
    UNION ALL SELECT 'links', 'no_tab', count(*) FROM link_lines WHERE NOT contains(line, chr(9))
    UNION ALL SELECT 'links', 'unknown_src', count(*) FROM raw_links
        WHERE src NOT IN (SELECT id FROM vertices)
    UNION ALL SELECT 'links', 'unknown_dst', count(*) FROM raw_links
        WHERE src IN (SELECT id FROM vertices) AND dst NOT IN (SELECT id FROM vertices)
    UNION ALL SELECT 'links', 'loaded', count(*) FROM edges"""

SOCIAL_ELEMENTS = """
    SELECT 'vertex' AS element, * FROM social_vertices
    UNION ALL BY NAME SELECT 'edge' AS element, * FROM social_edges"""

NETWORK_ELEMENTS = """
    SELECT 'vertex' AS element, * FROM net_vertices
    UNION ALL BY NAME SELECT 'edge' AS element, * FROM net_edges"""

ARTICLE_ELEMENTS = f"""
    WITH {ARTICLE_GRAPH}
    SELECT 'vertex' AS element, * FROM vertices
    UNION ALL BY NAME SELECT 'edge' AS element, * FROM edges"""

DISTINCT_PERSONS = f"""
    WITH {SOCIAL_GRAPH}
    SELECT * FROM vertices
    JOIN (SELECT id, count(*) AS copies FROM social_vertices GROUP BY id) USING (id)"""

FILLED_VERTICES = """
    SELECT id, value, false AS added FROM net_vertices
    UNION ALL
    SELECT id, 1, true FROM (SELECT src AS id FROM net_edges UNION SELECT dst FROM net_edges)
    WHERE id NOT IN (SELECT id FROM net_vertices)"""

VALID_SOCIAL_EDGES = f"WITH {SOCIAL_GRAPH} SELECT * FROM edges"

SOCIAL_TRIPLETS = f"""
    WITH {SOCIAL_GRAPH}
    SELECT src, a.name AS src_name, a.age AS src_age, relationship,
           dst, b.name AS dst_name, b.age AS dst_age
    FROM edges JOIN vertices a ON a.id = src JOIN vertices b ON b.id = dst"""

LABELLED_EDGES = """
    SELECT src, coalesce(a.label, src::VARCHAR) AS src_label,
           dst, coalesce(b.label, dst::VARCHAR) AS dst_label, weight
    FROM net_edges LEFT JOIN net_labels a ON a.id = src LEFT JOIN net_labels b ON b.id = dst"""

COLLAPSED_EDGES = """
    SELECT src, dst, count(*) AS copies, min(weight) AS weight,
           sum(weight)::BIGINT AS total_weight
    FROM net_edges GROUP BY src, dst"""

INTEGRITY_FINDINGS = """
    WITH declared AS (
        SELECT id, count(*) AS copies, count(DISTINCT value) AS readings
        FROM net_vertices GROUP BY id),
    ends AS (SELECT src AS id FROM net_edges UNION SELECT dst FROM net_edges)
    SELECT 'repeated_ids' AS finding, count(*) AS cases FROM declared WHERE copies > 1
    UNION ALL SELECT 'conflicting_ids', count(*) FROM declared WHERE readings > 1
    UNION ALL SELECT 'undeclared_ids', count(*) FROM ends ANTI JOIN declared USING (id)
    UNION ALL SELECT 'isolated_ids', count(*) FROM declared ANTI JOIN ends USING (id)
    UNION ALL SELECT 'unlabelled_ids', count(*) FROM declared ANTI JOIN net_labels USING (id)
    UNION ALL SELECT 'dangling_edges', count(*) FROM net_edges
        WHERE src NOT IN (SELECT id FROM declared) OR dst NOT IN (SELECT id FROM declared)
    UNION ALL SELECT 'self_loops', count(*) FROM net_edges WHERE src = dst
    UNION ALL SELECT 'parallel_edges', count(*) - count(DISTINCT (src, dst)) FROM net_edges
    UNION ALL SELECT 'null_weights', count(*) FROM net_edges WHERE weight IS NULL
    UNION ALL SELECT 'negative_weights', count(*) FROM net_edges WHERE weight < 0"""

MISSING_TARGETS = f"""
    WITH {ARTICLE_GRAPH}
    SELECT dst, count(*) AS links, count(DISTINCT id) AS linkers
    FROM raw_links LEFT JOIN vertices ON id = src
    WHERE dst NOT IN (SELECT id FROM vertices) GROUP BY dst"""

ARTICLE_DEGREES = f"""
    WITH {ARTICLE_GRAPH},
    degrees AS (
        SELECT id, (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
                   (SELECT count(*) FROM edges WHERE src = id) AS out_degree
        FROM vertices)
    SELECT *, CASE WHEN in_degree + out_degree = 0 THEN 'isolated' WHEN out_degree = 0 THEN 'sink'
                   WHEN in_degree = 0 THEN 'orphan' ELSE 'linked' END AS shape
    FROM degrees"""
