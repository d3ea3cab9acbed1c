"""DuckDB reference queries for ``edgeloom.plans.social``."""

from edgeloom.plans.inputs_sql import SOCIAL_GRAPH

_FRIENDS = f"""{SOCIAL_GRAPH},
    friendships AS (SELECT src, dst FROM edges WHERE relationship = 'friend' AND src <> dst),
    friends AS (SELECT src, dst FROM friendships UNION SELECT dst, src FROM friendships)"""

AUDIENCE_AGES = f"""
    WITH {SOCIAL_GRAPH}
    SELECT person.id, count(src) AS audience, count(*) FILTER (other.age > person.age) AS older,
           min(other.age) AS min_age, max(other.age) AS max_age, avg(other.age) AS mean_age
    FROM vertices person
    LEFT JOIN (SELECT DISTINCT src, dst FROM edges WHERE src <> dst) ON dst = person.id
    LEFT JOIN vertices other ON other.id = src
    GROUP BY person.id"""

MUTUAL_RELATIONSHIPS = f"""
    WITH {SOCIAL_GRAPH},
    ties AS (SELECT src, dst, relationship, count(*) AS copies FROM edges GROUP BY ALL)
    SELECT a.src AS id_a, a.dst AS id_b, a.relationship, a.copies AS a_to_b, b.copies AS b_to_a
    FROM ties a JOIN ties b ON b.src = a.dst AND b.dst = a.src AND b.relationship = a.relationship
    WHERE a.src < a.dst"""

EDGES_BETWEEN_AGE_BANDS = f"""
    WITH {SOCIAL_GRAPH},
    bands AS (
        SELECT id, CASE WHEN age >= 0 THEN age // 10 * 10 ELSE -1 END::BIGINT AS band FROM vertices)
    SELECT a.band AS src_band, b.band AS dst_band,
           if(relationship IN ('friend', 'follow'), relationship, 'other') AS kind,
           count(*) AS edges, count(DISTINCT src) AS senders, count(DISTINCT dst) AS receivers
    FROM edges JOIN bands a ON a.id = src JOIN bands b ON b.id = dst GROUP BY ALL"""

LABEL_COMMUNITIES = f"""
    WITH RECURSIVE {_FRIENDS},
    voters AS (SELECT src, dst FROM friends UNION ALL SELECT id, id FROM vertices),
    elected(iteration, id, community) AS (
        SELECT 0, id, id FROM vertices
        UNION ALL
        SELECT iteration + 1, dst, first(community ORDER BY votes DESC, community)
        FROM (
            SELECT iteration, dst, community, count(*) AS votes
            FROM elected JOIN voters ON src = id WHERE iteration < 10 GROUP BY ALL)
        GROUP BY iteration, dst)
    SELECT id, community, count(*) OVER (PARTITION BY community) AS size
    FROM elected WHERE iteration = 10"""

TRIANGLE_COUNTS = f"""
    WITH {SOCIAL_GRAPH},
    pairs AS (
        SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high
        FROM edges WHERE src <> dst),
    ends AS (SELECT unnest([low, high]) AS person FROM pairs),
    corners AS (
        SELECT unnest([a.low, a.high, b.high]) AS person
        FROM pairs a JOIN pairs b ON b.low = a.high
        SEMI JOIN pairs c ON c.low = a.low AND c.high = b.high),
    counts AS (
        SELECT id, (SELECT count(*) FROM ends WHERE person = id) AS neighbours,
                   (SELECT count(*) FROM corners WHERE person = id) AS triangles
        FROM vertices)
    SELECT *, CASE WHEN neighbours > 1 THEN 2 * triangles / (neighbours * (neighbours - 1)) END
              AS clustering
    FROM counts"""

FRIEND_SUGGESTIONS = f"""
    WITH {_FRIENDS},
    candidates AS (
        SELECT a.src, b.dst, count(*) AS shared
        FROM friends a JOIN friends b ON b.src = a.dst WHERE a.src <> b.dst GROUP BY ALL)
    SELECT src AS id, dst AS candidate, shared AS shared_friends,
           row_number() OVER (PARTITION BY src ORDER BY shared DESC, dst) AS position
    FROM candidates ANTI JOIN friends USING (src, dst) QUALIFY position <= 10"""

MOTIFS = f"""
    WITH {SOCIAL_GRAPH},
    ties AS (SELECT DISTINCT * FROM edges WHERE src <> dst),
    friend AS (SELECT src, dst FROM ties WHERE relationship = 'friend'),
    follow AS (SELECT src, dst FROM ties WHERE relationship = 'follow')
    SELECT 'friend_ring' AS pattern, ab.src AS a, ab.dst AS b, bc.dst AS c
    FROM friend ab JOIN friend bc ON bc.src = ab.dst
    JOIN friend ca ON ca.src = bc.dst AND ca.dst = ab.src
    WHERE a < b AND a < c
    UNION ALL
    SELECT 'shared_follow', a.id, b.id, ac.dst
    FROM friend ab JOIN vertices a ON a.id = ab.src JOIN vertices b ON b.id = ab.dst
    JOIN follow ac ON ac.src = a.id JOIN follow bc ON bc.src = b.id AND bc.dst = ac.dst
    ANTI JOIN ties ca ON ca.src = ac.dst AND ca.dst = a.id
    ANTI JOIN ties cb ON cb.src = ac.dst AND cb.dst = b.id
    WHERE a.age < b.age"""

ADOPTIONS = f"""
    WITH RECURSIVE {_FRIENDS},
    influences AS (
        SELECT src AS id, dst AS influencer FROM friends
        UNION SELECT src, dst FROM edges WHERE relationship = 'follow' AND src <> dst),
    counts AS (
        SELECT id, count(influencer) AS influencers
        FROM vertices LEFT JOIN influences USING (id) GROUP BY id),
    adopters(id, adopted_round, convinced_by) USING KEY (id) AS (
        SELECT id, 0::BIGINT, 0::BIGINT FROM vertices WHERE age BETWEEN 18 AND 29
        UNION ALL
        SELECT i.id, max(a.adopted_round) + 1, count(*)
        FROM influences i JOIN recurring.adopters a ON a.id = influencer
        JOIN counts c ON c.id = i.id
        WHERE i.id NOT IN (SELECT id FROM recurring.adopters) AND EXISTS (FROM adopters)
        GROUP BY i.id, influencers HAVING 2 * count(*) >= influencers)
    SELECT * FROM counts LEFT JOIN adopters USING (id)"""

ADULT_FOLLOW_LISTS = f"""
    WITH {SOCIAL_GRAPH},
    adults AS (SELECT * FROM vertices WHERE age BETWEEN 18 AND 120),
    staying AS (
        SELECT src, dst FROM edges WHERE relationship = 'follow'
        AND src IN (SELECT id FROM adults) AND dst IN (SELECT id FROM adults)),
    numbered AS (
        SELECT *, row_number() OVER (ORDER BY id) - 1 AS vertex_no FROM adults
        WHERE id IN (SELECT src FROM staying UNION SELECT dst FROM staying)),
    lists AS (
        SELECT src AS id, list(vertex_no ORDER BY vertex_no) AS targets
        FROM staying JOIN numbered ON id = dst GROUP BY src)
    SELECT numbered.*, coalesce(targets, []) AS targets FROM numbered LEFT JOIN lists USING (id)"""
