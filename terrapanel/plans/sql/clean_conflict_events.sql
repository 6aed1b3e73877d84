SELECT workbook, iso3, country, year, month, coalesce(sum(events), 0)::BIGINT AS events,
       CASE WHEN workbook <> 'demonstration_events' THEN coalesce(sum(fatalities), 0)::BIGINT END AS fatalities
FROM conflict_rows
WHERE has_code
GROUP BY workbook, iso3, country, year, month
