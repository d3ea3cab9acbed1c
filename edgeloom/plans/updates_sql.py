"""DuckDB reference queries for ``edgeloom.plans.updates``, each computed as a single batch."""

from edgeloom.plans.inputs_sql import ARTICLE_GRAPH, SPLIT_LINES, VALUED_NETWORK
from edgeloom.plans.messaging_sql import build_max_history_cte
from edgeloom.plans.paths_sql import build_shortest_paths_cte
from edgeloom.plans.ranks_sql import build_pagerank_cte

_MERGED = """
    winners AS (
        SELECT * FROM edge_changes
        WHERE kind IN ('upsert', 'delete') AND src IS NOT NULL AND dst IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1),
    merged AS (
        SELECT src, dst, weight, change_id FROM winners WHERE kind = 'upsert'
        UNION ALL
        SELECT src, dst, weight, NULL FROM net_edges ANTI JOIN winners USING (src, dst))"""

MERGED_EDGES = f"WITH {_MERGED} SELECT * FROM merged"

CURRENT_ARTICLES = f"""
    WITH {SPLIT_LINES}
    SELECT id, first(title ORDER BY delivery DESC, title) AS title,
           min(delivery) AS first_delivery, max(delivery) AS last_delivery
    FROM raw_articles GROUP BY id"""

DISTANCE_DIFFS = f"""
    WITH RECURSIVE {_MERGED}, {build_shortest_paths_cte("earlier")}, {build_shortest_paths_cte("later", "merged")}
    SELECT id, earlier.dist AS old_dist, later.dist AS new_dist
    FROM earlier FULL JOIN later USING (id) WHERE earlier.dist IS DISTINCT FROM later.dist"""

RANKS_BEFORE_AND_AFTER = f"""
    SELECT id, earlier.pagerank AS old_pagerank, later.pagerank AS new_pagerank
    FROM (WITH RECURSIVE {ARTICLE_GRAPH}, {build_pagerank_cte()} FROM ranks) later
    LEFT JOIN (
        WITH RECURSIVE {SPLIT_LINES},
        latest AS (SELECT max(delivery) FROM (FROM article_lines UNION ALL FROM link_lines)),
        vertices AS (SELECT DISTINCT id FROM raw_articles WHERE delivery < (FROM latest)),
        edges AS (
            SELECT src, dst FROM raw_links WHERE delivery < (FROM latest)
            AND src IN (FROM vertices) AND dst IN (FROM vertices)),
        {build_pagerank_cte()}
        FROM ranks) earlier USING (id)"""

LINK_COUNTS = f"""
    WITH {SPLIT_LINES}
    SELECT id, count(*) FILTER (leaves) AS out_links, count(*) FILTER (NOT leaves) AS in_links
    FROM (SELECT unnest([src, dst]) AS id, unnest([true, false]) AS leaves FROM raw_links)
    GROUP BY id"""

RELEASED_LINKS = f"""
    WITH {SPLIT_LINES},
    arrivals AS (SELECT id, min(delivery) AS arrival FROM raw_articles GROUP BY id)
    SELECT src, dst, delivery, greatest(delivery, a.arrival, b.arrival) AS ready_delivery
    FROM raw_links JOIN arrivals a ON a.id = src JOIN arrivals b ON b.id = dst"""

EDGE_STATES = f"""
    WITH {_MERGED}
    SELECT src, dst, change_id, kind = 'upsert' AS live, CASE WHEN live THEN weight END AS weight
    FROM winners"""

UPDATED_DISTANCES = f"""
    WITH RECURSIVE {_MERGED}, {build_shortest_paths_cte("tree", "merged")} SELECT id, dist FROM tree"""

HOURLY_MESSAGE_AGGREGATES = """
    SELECT dst AS id, date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS window_start,
           count(DISTINCT message_id) AS messages,
           min(payload) AS min_payload, max(payload) AS max_payload
    FROM net_messages WHERE logged_at <= sent_at + INTERVAL 24 HOURS GROUP BY ALL"""

UPDATED_MAXIMA = f"""
    WITH RECURSIVE {VALUED_NETWORK},
    offered AS (
        SELECT id, greatest(max(value), max(payload)) AS value
        FROM vertices LEFT JOIN net_messages ON dst = id GROUP BY id),
    {build_max_history_cte("offered")}
    SELECT id, max(value) AS value FROM history GROUP BY id"""

EDGE_VERSIONS = """
    WITH counted AS (
        SELECT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at) FROM edge_changes
        WHERE kind IN ('upsert', 'delete') AND src IS NOT NULL AND dst IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY src, dst, changed_at ORDER BY change_id DESC) = 1),
    firsts AS (SELECT src, dst, min(changed_at) AS valid_to FROM counted GROUP BY src, dst)
    SELECT src, dst, weight, change_id, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY src, dst ORDER BY changed_at) AS valid_to
    FROM counted QUALIFY kind = 'upsert'
    UNION ALL
    SELECT src, dst, weight, NULL, NULL, valid_to
    FROM net_edges LEFT JOIN firsts USING (src, dst)"""
