WITH known AS (
    SELECT *
    FROM (SELECT *, unnest([1, 3, 6, 12]) AS months_after FROM dated_conflict_rows)
    WHERE retrieved_at_utc < make_date(year, month, 1) + to_months(months_after + 1)
    QUALIFY row_number() OVER (
        PARTITION BY workbook, iso3, admin2_pcode, year, month, months_after
        ORDER BY retrieved_at_utc DESC, events DESC NULLS LAST, fatalities DESC NULLS LAST
    ) = 1
),
finals AS (
    SELECT workbook, iso3, year, month, unnest([1, 3, 6, 12]) AS months_after,
           coalesce(sum(events), 0)::BIGINT AS final_events
    FROM upsert_conflict_revisions
    GROUP BY workbook, iso3, year, month
)
SELECT workbook, iso3, year, month, months_after, count(retrieved_at_utc) AS areas_known,
       coalesce(sum(events), 0)::BIGINT AS events, coalesce(sum(fatalities), 0)::BIGINT AS fatalities, final_events
FROM finals
LEFT JOIN known USING (workbook, iso3, year, month, months_after)
GROUP BY ALL
