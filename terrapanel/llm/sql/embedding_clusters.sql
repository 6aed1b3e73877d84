-- Measures every vector against every centroid, without a tree.
WITH RECURSIVE points AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
rounds(done, centroids) AS (
    SELECT 0, list(vector ORDER BY sha256('1:' || vec_id))[:16] FROM points
    UNION ALL
    SELECT done + 1, [coalesce(moved[number], centroids[number]) FOR number IN range(1, len(centroids) + 1)]
    FROM (
        SELECT done, centroids, map(list(number), list(mean)) AS moved
        FROM (
            SELECT done, centroids, number,
                   [floor(list_sum([v[i] FOR v IN members]) / len(members))::BIGINT FOR i IN range(1, 65)] AS mean
            FROM (
                SELECT done, centroids, list_position(distances, list_min(distances))::BIGINT AS number,
                       list(vector) AS members
                FROM (
                    SELECT *, [list_sum([(vector[i] - c[i]) * (vector[i] - c[i]) FOR i IN range(1, 65)])
                               FOR c IN centroids] AS distances
                    FROM rounds, points
                )
                GROUP BY ALL
            )
        )
        GROUP BY ALL
    )
    WHERE done < 3
),
assigned AS (
    SELECT vec_id, centroids, list_min(distances)::BIGINT AS distance, list_position(distances, distance) AS number
    FROM (
        SELECT *, [list_sum([(vector[i] - c[i]) * (vector[i] - c[i]) FOR i IN range(1, 65)]) FOR c IN centroids]
                      AS distances
        FROM rounds, points WHERE done = 3
    )
)
SELECT vec_id, (number - 1)::INT AS cluster, distance,
       (sum(distance) OVER (PARTITION BY number))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroids[number], ',')) AS centroid_sha256
FROM assigned
