SELECT workbook, year, count(*) AS input_rows, count(*) FILTER (NOT has_code) AS rejected_rows,
       count(*) FILTER (has_code AND NOT is_dated) AS undated_rows, count(*) FILTER (is_dated) AS dated_rows,
       coalesce(sum(events), 0)::BIGINT AS input_events,
       coalesce(sum(events) FILTER (NOT has_code), 0)::BIGINT AS rejected_events,
       coalesce(sum(events) FILTER (has_code AND NOT is_dated), 0)::BIGINT AS undated_events,
       coalesce(sum(events) FILTER (is_dated), 0)::BIGINT AS dated_events,
       count(DISTINCT (iso3, country, month)) FILTER (is_dated) AS dated_keys
FROM (SELECT *, has_code AND year IS NOT NULL AND month IS NOT NULL AS is_dated FROM conflict_rows)
GROUP BY workbook, year
