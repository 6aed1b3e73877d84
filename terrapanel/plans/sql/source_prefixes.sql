SELECT * FROM (VALUES
    ('civilian_targeting', 'civilian_targeting'),
    ('demonstration_events', 'demonstration_events'),
    ('political_violence', 'political_violence'),
    ('epidemic_daily', 'who_covid'),
    ('disaster_alerts', 'gdacs'),
    ('conflict_forecasts', 'views_conflict_forecasts'),
    ('risk_indicators', 'inform_risk'),
    ('health_statistics', 'whs2026'),
    ('risk_index', 'worldriskindex')
) AS sources (source, prefix)
