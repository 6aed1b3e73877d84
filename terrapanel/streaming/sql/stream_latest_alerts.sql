SELECT id, iso3, event_type, severity_value, max(severity_value) OVER alert AS peak_severity_value,
       count(DISTINCT retrieved_at_utc) OVER alert AS issue_count,
       min(retrieved_at_utc) OVER alert AS first_retrieved_at_utc,
       max(retrieved_at_utc) OVER alert AS last_retrieved_at_utc
FROM alert_rows
WHERE id IS NOT NULL
WINDOW alert AS (PARTITION BY id)
QUALIFY row_number() OVER (
    alert
    ORDER BY retrieved_at_utc DESC, severity_value DESC NULLS LAST, iso3 DESC NULLS LAST, event_type DESC NULLS LAST
) = 1
