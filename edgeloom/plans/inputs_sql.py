"""DuckDB common table expressions for the input graphs, shared by the other SQL modules."""

SPLIT_LINES = """
    raw_articles AS (
        SELECT split_part(line, chr(9), 1) AS id,
               substr(line, strpos(line, chr(9)) + 1) AS title, delivery
        FROM article_lines WHERE contains(line, chr(9))),
    raw_links AS (
        SELECT split_part(line, chr(9), 1) AS src,
               substr(line, strpos(line, chr(9)) + 1) AS dst, delivery
        FROM link_lines WHERE contains(line, chr(9)))"""

ARTICLE_GRAPH = f"""{SPLIT_LINES},
    vertices AS (SELECT id, min(title) AS title FROM raw_articles GROUP BY id),
    edges AS (
        SELECT src, dst FROM raw_links
        WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices))"""

SOCIAL_GRAPH = """
    vertices AS (
        SELECT * FROM social_vertices WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, age NULLS LAST) = 1),
    edges AS (
        SELECT * FROM social_edges
        WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices))"""

VALUED_NETWORK = """
    edges AS (SELECT * FROM net_edges),
    vertices AS (
        SELECT id, min(value) AS value FROM net_vertices GROUP BY id
        UNION ALL
        SELECT id, 1 FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
        WHERE id NOT IN (SELECT id FROM net_vertices))"""

NETWORK_IDS = """
    network_ids AS (
        SELECT id FROM net_vertices UNION SELECT id FROM net_sources
        UNION SELECT src FROM net_edges UNION SELECT dst FROM net_edges)"""

MAIN_SOURCE = "(SELECT id FROM net_sources ORDER BY id LIMIT 1)"
