SELECT workbook, iso3, admin2_pcode, year, month, events, fatalities, retrieved_at_utc,
       min(retrieved_at_utc) OVER area AS first_retrieved_at_utc
FROM dated_conflict_rows
WINDOW area AS (PARTITION BY workbook, iso3, admin2_pcode, year, month)
QUALIFY row_number() OVER (area ORDER BY retrieved_at_utc DESC, events DESC NULLS LAST, fatalities DESC NULLS LAST) = 1
