WITH districts AS (
    SELECT iso3, year, admin2_pcode, coalesce(sum(events), 0)::BIGINT AS events, sum(fatalities)::BIGINT AS fatalities
    FROM conflict_rows
    WHERE workbook = 'political_violence' AND has_code AND NOT is_blank(admin2_pcode) AND year IS NOT NULL
    GROUP BY ALL
)
SELECT iso3, year, (row_number() OVER (country ORDER BY fatalities DESC, events DESC, admin2_pcode))::INT AS position,
       admin2_pcode, events, fatalities, fatalities / sum(fatalities) OVER country AS fatality_share
FROM districts
WHERE fatalities > 0
WINDOW country AS (PARTITION BY iso3, year)
QUALIFY position <= 5
