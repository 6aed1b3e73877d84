SELECT source, feature_label(label) AS clean_label, count(DISTINCT [label])::INT AS label_count,
       string_agg(DISTINCT label, '|' ORDER BY label) AS raw_labels, count(*) AS row_count
FROM (
    SELECT 'risk_indicators' AS source, present(indicatorid) AS label FROM risk_indicators
    UNION ALL
    SELECT 'health_statistics', present(indicatorcode) FROM health_statistics
)
GROUP BY source, clean_label
HAVING label_count > 1
