"""Brute-force DuckDB reference queries for the jobs expressible in SQL. Tests compare job output against them."""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a, usable b
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reach.vec_id, links.other FROM reach JOIN links ON links.vec_id = reach.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reach GROUP BY vec_id
"""

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1)::INTEGER - 1 AS number
    FROM documents
), filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
           row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), long_runs AS (
    SELECT a.doc_id, a.number AS first_line, max(b.number) AS last_line, list(b.line ORDER BY b.place) AS run
    FROM filled a, range(1, 4) lengths(length), filled b
    WHERE b.doc_id = a.doc_id AND b.place BETWEEN a.place AND a.place + length - 1
    GROUP BY a.doc_id, a.number, length HAVING count(*) = 3 OR sum(b.words) >= 50
), later_runs AS (
    FROM long_runs QUALIFY rank() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS gone FROM later_runs
), cut AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
           list(number ORDER BY number) FILTER (gone) AS removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, cut.text, coalesce(removed_lines, []) AS removed_lines, coalesce(len(removed_lines), 0) AS n_removed
FROM documents LEFT JOIN cut USING (doc_id)
"""

_ASSIGN_CLUSTERS_SQL = """
assigned_{0} AS MATERIALIZED (
    SELECT vec_id, point, cluster,
           list_sum(list_transform(point, lambda x, i: (x - centre[i]) * (x - centre[i])))::BIGINT AS distance
    FROM points, centroids_{0} QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_UPDATE_CENTROIDS_SQL = """
sums_{0} AS (
    SELECT cluster, i, sum(point[i]) AS total, count(*) AS members FROM assigned_{0}, range(1, 65) places(i) GROUP BY ALL
), means_{0} AS (
    SELECT cluster, list(floor(total / members)::BIGINT ORDER BY i) AS mean FROM sums_{0} GROUP BY cluster
), centroids_{1} AS MATERIALIZED (
    SELECT cluster, coalesce(mean, centre) AS centre FROM centroids_{0} LEFT JOIN means_{0} USING (cluster)
)"""

_KMEANS_ITERATIONS_SQL = ",".join(
    template.format(iteration, iteration + 1)
    for iteration in range(5)
    for template in (_ASSIGN_CLUSTERS_SQL, _UPDATE_CENTROIDS_SQL)
)

EMBEDDING_CLUSTERS_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS point FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids_0 AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('2:' || vec_id))::INTEGER - 1 AS cluster, point AS centre
    FROM points QUALIFY cluster < 40
), {_KMEANS_ITERATIONS_SQL}, {_ASSIGN_CLUSTERS_SQL.format(5)}
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned_5 JOIN centroids_5 USING (cluster)
"""
