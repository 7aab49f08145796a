"""DuckDB SQL equivalents of the plans in :mod:`hubbub.plans.discussions`."""

from hubbub.plans.shared_sql import IN_2017, DEDUPLICATED_COMMENTS, seconds_between_sql

# One row per comment in the parseable thread documents. `path` holds the array indices from the root to the comment.
THREAD_NODES = """(
    WITH RECURSIVE nodes(fetch_id, community, opened, path, node, children) AS (
        SELECT fetch_id, doc ->> 'subreddit', try_cast(doc ->> 'created_utc' AS DOUBLE), []::BIGINT[], NULL::JSON,
               doc -> '$.comments[*]'
        FROM (SELECT fetch_id, try_cast(doc AS JSON) AS doc FROM thread_docs)
        UNION ALL
        SELECT fetch_id, community, opened, list_append(path, place), child, child -> '$.replies[*]'
        FROM (SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS place FROM nodes)
        WHERE json_type(child) = 'OBJECT' AND (child ->> 'kind') IS DISTINCT FROM 'more'
    )
    SELECT * EXCLUDE (children), row_number() OVER (PARTITION BY fetch_id ORDER BY path)::INT AS position
    FROM nodes WHERE len(path) > 0
)"""

FLATTEN_THREADS = f"""
WITH flat AS (SELECT fetch_id, position, path, array_pop_back(path) AS above, node ->> 'id' AS id FROM {THREAD_NODES})
SELECT node.fetch_id, node.position, len(node.path)::INT AS depth, node.id, parent.position AS parent_position,
       count(reply.position)::INT AS replies
FROM flat node
LEFT JOIN flat parent ON parent.fetch_id = node.fetch_id AND parent.path = node.above
LEFT JOIN flat reply ON reply.fetch_id = node.fetch_id AND reply.above = node.path
GROUP BY ALL
"""

COMMENTS_OF_SUBMISSIONS = f"""
SELECT id, subreddit, link_id, author, created_utc FROM community_comments
WHERE link_id IN (SELECT name FROM submissions WHERE {IN_2017})
"""

_DELAY = seconds_between_sql("opened", "created_utc")
THREAD_SUMMARY = f"""
SELECT link_id, count(id) AS comments, count(DISTINCT author) AS authors,
       count(*) FILTER (parent_id = link_id) AS top_level,
       count(*) FILTER ({_DELAY} >= 0 AND {_DELAY} < 3600) AS first_hour,
       min({_DELAY}) AS first_seconds, max({_DELAY}) AS last_seconds
FROM (SELECT name AS link_id, min(created_utc) AS opened FROM submissions WHERE name IS NOT NULL GROUP BY 1)
LEFT JOIN {DEDUPLICATED_COMMENTS} USING (link_id) GROUP BY link_id
"""

# One row per comment reachable from a root, with its ancestor IDs ordered from root to parent.
_ANCESTOR_PATHS = f"""(
    WITH RECURSIVE nodes AS (SELECT id, parent_id FROM {DEDUPLICATED_COMMENTS}),
    lineages(id, root_id, root_parent_id, ancestors) AS (
        SELECT node.id, node.id, node.parent_id, []::VARCHAR[]
        FROM nodes node ANTI JOIN nodes parent ON node.parent_id = 't1_' || parent.id
        UNION ALL
        SELECT nodes.id, root_id, root_parent_id, list_append(ancestors, lineages.id)
        FROM lineages JOIN nodes ON nodes.parent_id = 't1_' || lineages.id
    )
    FROM lineages
)"""

COMMENT_DEPTHS = f"""
SELECT id, root_id, len(ancestors)::INT AS depth, coalesce(starts_with(root_parent_id, 't3_'), false) AS complete
FROM (SELECT DISTINCT id FROM community_comments) LEFT JOIN {_ANCESTOR_PATHS} USING (id)
"""

REPLY_SUBTREE_SIZES = f"""
SELECT id, count(*) FILTER (steps = 1) AS direct_replies, count(*) AS descendants, max(steps)::INT AS height
FROM (SELECT unnest(ancestors) AS id, len(ancestors) + 1 - generate_subscripts(ancestors, 1) AS steps FROM {_ANCESTOR_PATHS})
GROUP BY id
"""

_EDGES = f"""(
    SELECT reply.author AS from_author, parent.author AS to_author, count(*) AS replies,
           min(reply.created_utc) AS first_reply, max(reply.created_utc) AS last_reply
    FROM {DEDUPLICATED_COMMENTS} reply JOIN {DEDUPLICATED_COMMENTS} parent ON reply.parent_id = 't1_' || parent.id
    WHERE reply.author <> parent.author GROUP BY ALL
)"""

REPLY_EDGES = f"""
WITH edges AS {_EDGES}
SELECT edge.*, back.replies IS NOT NULL AS mutual
FROM edges edge LEFT JOIN edges back ON back.from_author = edge.to_author AND back.to_author = edge.from_author
"""

AUTHOR_INFLUENCE = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, replies / sum(replies) OVER (PARTITION BY from_author) AS share FROM {_EDGES}
), nodes AS MATERIALIZED (
    SELECT author, count(*) OVER () AS size, author NOT IN (SELECT from_author FROM edges) AS silent
    FROM (SELECT from_author AS author FROM edges UNION SELECT to_author FROM edges)
), ranks(step, author, influence) AS (
    SELECT 0, author, 1 / size FROM nodes
    UNION ALL
    SELECT step + 1, author,
           0.15 / size + 0.85 * (coalesce(received, 0) + sum(influence * silent::INT) OVER () / size)
    FROM ranks JOIN nodes USING (author) LEFT JOIN (
        SELECT to_author AS author, sum(influence * share) AS received
        FROM ranks JOIN edges ON from_author = ranks.author GROUP BY 1
    ) USING (author) WHERE step < 20
)
SELECT author, influence, coalesce(sum(replies), 0)::BIGINT AS replies_received
FROM ranks LEFT JOIN edges ON to_author = author WHERE step = 20 GROUP BY ALL
"""

MUTUAL_REPLY_GROUPS = f"""
WITH RECURSIVE strong AS (SELECT from_author, to_author FROM {_EDGES} WHERE replies >= 2),
partners(author, partner) AS MATERIALIZED (FROM strong INTERSECT SELECT to_author, from_author FROM strong),
reached(author, origin) AS (
    SELECT author, author FROM partners
    UNION
    SELECT partner, origin FROM reached JOIN partners USING (author) WHERE origin < partner
)
SELECT author, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, count(*) AS partners
FROM (SELECT author, min(origin) AS group_id FROM reached GROUP BY author) JOIN partners USING (author)
GROUP BY author, group_id
"""
