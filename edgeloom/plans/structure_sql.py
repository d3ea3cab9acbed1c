"""DuckDB reference queries for ``edgeloom.plans.structure``."""

from edgeloom.plans.inputs_sql import VALUED_NETWORK

CONNECTED_COMPONENTS = f"""
    WITH RECURSIVE {VALUED_NETWORK},
    joins AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
    components(id, component) USING KEY (id) AS (
        SELECT id, id FROM vertices
        UNION ALL
        SELECT dst, min(a.component)
        FROM components a JOIN joins ON src = a.id LEFT JOIN recurring.components b ON b.id = dst
        GROUP BY dst HAVING min(a.component) < min(b.component))
    SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM components"""
