SELECT workbook, sheet_name, iso3 AS raw_code, NOT is_blank(iso3) AS has_code, present(iso3) AS iso3,
       present(country) AS country, valid_year(year) AS year, read_month(month) AS month,
       present(admin1) AS admin1, present(admin2) AS admin2, present(admin1_pcode) AS admin1_pcode,
       present(admin2_pcode) AS admin2_pcode, events, fatalities, retrieved_at_utc,
       to_json(struct_pack(*COLUMNS(* EXCLUDE retrieved_at_utc))) AS stored_values
FROM conflict_events
