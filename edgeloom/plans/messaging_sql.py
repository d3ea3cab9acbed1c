"""DuckDB reference queries for ``edgeloom.plans.messaging``."""

from edgeloom.plans.inputs_sql import (
    MAIN_SOURCE,
    NETWORK_IDS,
    SOCIAL_GRAPH,
    VALUED_NETWORK,
)


def build_max_history_cte(seed_table: str) -> str:
    """Build the ``history`` CTE: values per superstep of max propagation from ``seed_table``."""
    return f"""
    carriers AS (SELECT src, dst FROM edges UNION SELECT id, id FROM {seed_table}),
    history(superstep, id, old_value, value) AS (
        SELECT 0::BIGINT, id, value, value FROM {seed_table}
        UNION ALL
        SELECT superstep + 1, dst, max(value) FILTER (src = dst), max(value)
        FROM history JOIN carriers ON src = id
        WHERE (SELECT bool_or(superstep = 0 OR value IS DISTINCT FROM old_value) FROM history)
        GROUP BY superstep, dst)"""


_PROPAGATION = f"""{VALUED_NETWORK}, {build_max_history_cte("vertices")},
    propagated AS (
        SELECT id, max(value) FILTER (superstep = 0) AS start_value, max(value) AS value
        FROM history GROUP BY id)"""

SENT_MESSAGES = f"""
    WITH {VALUED_NETWORK},
    triplets AS (
        SELECT src, dst, weight, a.value::BIGINT AS offer, b.value AS held
        FROM edges JOIN vertices a ON a.id = src JOIN vertices b ON b.id = dst)
    SELECT 'max' AS rule, src, dst, offer AS msg FROM triplets
    WHERE offer IS NOT NULL AND (held IS NULL OR held < offer)
    UNION ALL
    SELECT 'cost', src, dst, offer + weight FROM triplets
    WHERE offer + weight IS NOT NULL AND (held IS NULL OR held > offer + weight)"""

AGGREGATED_MESSAGES = """
    SELECT dst AS id, count(DISTINCT message_id) AS messages, max(payload) AS max_payload,
           min(payload) AS min_payload, first(src ORDER BY payload, src) AS min_sender
    FROM net_messages WHERE payload IS NOT NULL GROUP BY dst"""

UPDATED_VERTICES = """
    WITH declared AS (SELECT id, min(value) AS old_value FROM net_vertices GROUP BY id)
    SELECT id, old_value, count(payload) > 0 AS received,
           greatest(old_value, max(payload)) AS raised_value,
           coalesce(min(payload), old_value) AS replaced_value
    FROM declared LEFT JOIN net_messages ON dst = id GROUP BY id, old_value"""

GAINED_WEIGHTS = f"""
    WITH RECURSIVE {VALUED_NETWORK},
    states(superstep, id, value, receipts, active) AS (
        SELECT 0, id, value::BIGINT, 0::BIGINT, true FROM vertices
        UNION ALL
        SELECT superstep + 1, id, value + coalesce(gain, 0), receipts + (gain IS NOT NULL)::INT,
               gain IS NOT NULL
        FROM states LEFT JOIN (
            SELECT dst, sum(weight)::BIGINT AS gain
            FROM edges JOIN states a ON a.id = src JOIN states b ON b.id = dst
            WHERE a.active AND a.value > b.value GROUP BY dst) ON dst = id
        WHERE superstep < 5)
    SELECT id, value, receipts AS rounds_received FROM states WHERE superstep = 5"""

OLDEST_UPSTREAM = f"""
    WITH RECURSIVE {SOCIAL_GRAPH},
    ages AS (SELECT id, age AS value FROM vertices), {build_max_history_cte("ages")}
    SELECT id, max(value) AS oldest FROM history WHERE superstep <= 5 GROUP BY id"""

COST_UPDATES = f"""
    WITH RECURSIVE {NETWORK_IDS},
    states(superstep, id, old_value, dist) AS (
        SELECT 0::BIGINT, id, home, home
        FROM (SELECT id, CASE WHEN id IN {MAIN_SOURCE} THEN 0::BIGINT END AS home FROM network_ids)
        UNION ALL
        SELECT superstep + 1, id, dist, least(dist, offer)
        FROM states LEFT JOIN (
            SELECT dst, min(dist + weight) AS offer
            FROM net_edges JOIN states ON id = src GROUP BY dst) ON dst = id
        WHERE (SELECT bool_or(superstep = 0 OR dist IS DISTINCT FROM old_value) FROM states))
    SELECT superstep, id, old_value, CASE WHEN superstep > 0 THEN dist END AS msg, dist AS new_value
    FROM states WHERE superstep = 0 OR dist IS DISTINCT FROM old_value"""

PROPAGATED_MAXIMA = f"WITH RECURSIVE {_PROPAGATION} SELECT * FROM propagated"

LARGEST_VALUE = f"WITH {VALUED_NETWORK} SELECT max(value) AS max_value FROM vertices"

MAXIMUM_REPORT = f"""
    WITH RECURSIVE {_PROPAGATION}
    SELECT max(value) AS max_value,
           count(*) FILTER (value = (SELECT max(value) FROM propagated)) AS holders,
           count(*) FILTER (value IS DISTINCT FROM start_value) AS raised,
           max(value) || ' is the maximum value in the graph' AS line
    FROM propagated"""

MAXIMUM_ORIGINS = f"""
    WITH RECURSIVE {_PROPAGATION},
    arrivals AS (
        SELECT id, value, min(superstep) AS hops
        FROM history JOIN propagated USING (id, value) GROUP BY id, value),
    origins(id, value, origin, hops) AS (
        SELECT id, value, id, hops FROM arrivals WHERE hops = 0
        UNION ALL
        SELECT b.id, b.value, min(origin), b.hops
        FROM origins a JOIN edges ON src = a.id
        JOIN arrivals b ON b.id = dst AND b.value = a.value AND b.hops = a.hops + 1
        GROUP BY b.id, b.value, b.hops)
    SELECT id, origins.value, origin, hops FROM vertices LEFT JOIN origins USING (id)"""

MAXIMUM_UPDATES = f"""
    WITH RECURSIVE {_PROPAGATION}
    SELECT superstep, id, old_value, CASE WHEN superstep > 0 THEN value END AS msg,
           value AS new_value
    FROM history WHERE superstep = 0 OR value IS DISTINCT FROM old_value"""

MAXIMUM_MESSAGES = f"""
    WITH RECURSIVE {_PROPAGATION}
    SELECT a.superstep, src, dst, a.value AS src_value, b.value AS dst_value, a.value AS msg
    FROM edges JOIN history a ON a.id = src
    LEFT JOIN history b ON b.id = dst AND b.superstep = a.superstep
    WHERE a.value IS NOT NULL AND (b.value IS NULL OR b.value < a.value)"""
