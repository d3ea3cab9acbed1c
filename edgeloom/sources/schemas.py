"""Explicit schemas for all inputs. Schemas are never inferred, and all fields are nullable."""

# A weighted network with 64-bit ids.
VERTICES = "id BIGINT, value INT"
EDGES = "src BIGINT, dst BIGINT, weight INT"
LABELS = "id BIGINT, label STRING"
SOURCES = "id BIGINT"
PARENTS = "id BIGINT, parent BIGINT"
ROUTE_REQUESTS = "request_id BIGINT, src BIGINT, dst BIGINT"
MESSAGES = "message_id BIGINT, sent_at TIMESTAMP, logged_at TIMESTAMP, src BIGINT, dst BIGINT, payload INT"
EDGE_CHANGES = (
    "change_id BIGINT, changed_at TIMESTAMP, logged_at TIMESTAMP, kind STRING, "
    "src BIGINT, dst BIGINT, weight INT"
)

# Raw lines from article or link files, tagged with their delivery number.
DELIVERED_LINES = "line STRING, delivery INT"

# A social graph with string ids.
PERSONS = "id STRING, name STRING, age INT"
RELATIONSHIPS = "src STRING, dst STRING, relationship STRING"

# The order database columns used to build the parts graph.
PARTS = "p_partkey BIGINT, p_name STRING"
ORDER_LINES = "l_orderkey BIGINT, l_linenumber INT, l_partkey BIGINT"
