-- The declared ranges as two maps from metric to bound, in one row.
SELECT map(list(metric), list(min_value)) AS low, map(list(metric), list(max_value)) AS high
FROM metric_domains
