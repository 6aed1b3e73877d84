SELECT *, year(first_day)::INT AS year, month(first_day)::INT AS month
FROM (
    SELECT id, iso3 AS raw_code, NOT is_blank(iso3) AS has_code, present(iso3) AS iso3, present(country) AS country,
           present(post) AS post, present(event_type) AS event_type, finite(severity_value) AS severity_value,
           read_date(from_date) AS first_day, read_date(to_date) AS stated_end, retrieved_at_utc,
           to_json(struct_pack(*COLUMNS(* EXCLUDE retrieved_at_utc))) AS stored_values
    FROM disaster_alerts
)
