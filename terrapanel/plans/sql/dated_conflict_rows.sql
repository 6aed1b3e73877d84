SELECT *, year * 12 + month AS month_index FROM conflict_rows WHERE has_code AND year IS NOT NULL AND month IS NOT NULL
