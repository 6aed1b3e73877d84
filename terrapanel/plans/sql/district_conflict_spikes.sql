WITH months AS (
    SELECT workbook, iso3, admin2_pcode, json_array(workbook, iso3, admin2_pcode) AS area, year, month, month_index,
           coalesce(sum(events), 0)::BIGINT AS events
    FROM dated_conflict_rows
    GROUP BY ALL
)
SELECT new.workbook, new.iso3, new.admin2_pcode, new.year, new.month, new.events, count(*)::INT AS baseline_months,
       avg(old.events) AS baseline_mean, max(old.events) AS baseline_max
FROM months AS new
JOIN months AS old ON old.area = new.area AND new.month_index - old.month_index BETWEEN 1 AND 12
WHERE new.events >= 10
GROUP BY new.workbook, new.iso3, new.admin2_pcode, new.year, new.month, new.events
HAVING count(*) >= 6 AND new.events * count(*) > 3 * sum(old.events)
