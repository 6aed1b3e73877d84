WITH loads AS (
    SELECT *, 1 + (retrieved_at_utc >= '2021-01-01')::INT + (retrieved_at_utc >= '2023-01-01')::INT AS load_number,
           if(kind = 'sum', coalesce(value, 0), value) AS amount
    FROM raw_measurements
    WHERE retrieved_at_utc IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
)
SELECT iso3, country, year, month, feature,
       CASE kind WHEN 'sum' THEN sum(amount) WHEN 'max' THEN max(amount) ELSE avg(amount) END AS value,
       CASE kind WHEN 'sum' THEN sum(early) WHEN 'max' THEN max(early) ELSE avg(early) END AS initial_value,
       min(load_number) AS first_load
FROM (SELECT *, if(load_number = 1, amount, NULL) AS early FROM loads WHERE amount IS NOT NULL)
GROUP BY iso3, country, year, month, feature, kind
