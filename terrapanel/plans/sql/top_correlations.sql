SELECT (row_number() OVER (ORDER BY round(abs(correlation), 6) DESC, feature_a, feature_b))::INT AS position, *
FROM numeric_correlations
WHERE correlation IS NOT NULL
QUALIFY position <= 25
