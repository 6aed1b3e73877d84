WITH additions AS (
    SELECT file_id, entry.*
    FROM field_positions, LATERAL (VALUES
        ('source_dataset', 'provenance', NULL, true),
        ('source_file', 'provenance', NULL, true),
        ('source_sheet_name', 'provenance', NULL, sheet_name IS NOT NULL),
        ('hrp_status', 'provenance', NULL, sheet_name IS NOT NULL),
        ('country', 'alias', headers[country_at], country_at IS NOT NULL),
        ('iso3', 'alias', headers[iso3_at], iso3_at IS NOT NULL),
        ('year', 'alias', headers[year_at], year_at IS NOT NULL),
        ('year', 'date', headers[date_at], year_at IS NULL AND date_at IS NOT NULL),
        ('month', 'date', headers[date_at], date_at IS NOT NULL),
        ('month_name', 'derived', NULL, coalesce(month_at, date_at) IS NOT NULL),
        ('country_month', 'derived', NULL, coalesce(year_at + month_at, date_at) IS NOT NULL)
    ) AS entry (column_name, origin, from_header, applies)
),
own AS (
    SELECT file_id, header_slug AS column_name, 'header' AS origin, header AS from_header, position
    FROM landed_headers SEMI JOIN field_positions USING (file_id)
),
layout AS (
    SELECT * FROM own
    UNION ALL
    SELECT file_id, column_name, origin, from_header, NULL
    FROM additions ANTI JOIN own USING (file_id, column_name)
    WHERE applies
)
SELECT file_id,
       (row_number() OVER (PARTITION BY file_id ORDER BY list_position([
           'source_dataset', 'source_file', 'source_sheet_name', 'hrp_status', 'country', 'iso3', 'year', 'month',
           'month_name', 'country_month', 'admin1', 'admin2', 'admin1_pcode', 'admin2_pcode', 'events', 'fatalities'
       ], column_name), layout.position))::INT AS position,
       column_name, origin, from_header
FROM layout
