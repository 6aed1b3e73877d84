WITH listings AS (
    SELECT lower(trimmed(post)) AS post_key, iso3, present(country) AS country, present(mission) AS mission,
           present(region) AS region, count(*) AS times
    FROM post_lookup
    WHERE NOT is_blank(post) AND NOT is_blank(iso3)
    GROUP BY ALL
)
SELECT post_key, iso3, country, mission, region, (sum(times) OVER post)::BIGINT AS listed_rows,
       count(DISTINCT iso3) OVER post > 1 AS conflicting
FROM listings
WINDOW post AS (PARTITION BY post_key)
QUALIFY row_number() OVER (PARTITION BY post_key ORDER BY times DESC, iso3, country, mission, region) = 1
