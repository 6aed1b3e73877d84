SELECT workbook, iso3, year, month, count(*) AS area_count,
       count(*) FILTER (first_retrieved_at_utc <> retrieved_at_utc) AS restated_areas,
       coalesce(sum(events), 0)::BIGINT AS events, coalesce(sum(fatalities), 0)::BIGINT AS fatalities
FROM upsert_conflict_revisions
GROUP BY ALL
