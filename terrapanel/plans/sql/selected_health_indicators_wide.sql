SELECT iso3, country, year, month,
       max(value) FILTER (indicator = 'whs_hs_life') AS whs_hs_life,
       max(value) FILTER (indicator = 'whs_hs_beds') AS whs_hs_beds,
       max(value) FILTER (indicator = 'whs_hs_vac_1') AS whs_hs_vac_1,
       max(value) FILTER (indicator = 'whs_hs_water') AS whs_hs_water,
       max(value) FILTER (indicator = 'whs_hs_spend') AS whs_hs_spend,
       max(value) FILTER (indicator = 'whs_hs_sleep') AS whs_hs_sleep,
       annual_carried_monthly
FROM clean_health_statistics
WHERE indicator IN ('whs_hs_life', 'whs_hs_beds', 'whs_hs_vac_1', 'whs_hs_water', 'whs_hs_spend', 'whs_hs_sleep')
GROUP BY ALL
