-- How often logged intervals held the true value.
SELECT model_version, eval_set, confidence_level, count(*) AS n_rows,
       count(*) FILTER (y_true BETWEEN lower_bound AND upper_bound) AS n_covered, n_covered / n_rows AS coverage,
       avg(upper_bound - lower_bound) AS mean_width
FROM prediction_log
WHERE isfinite(y_true) AND isfinite(lower_bound) AND isfinite(upper_bound) AND isfinite(confidence_level)
GROUP BY model_version, eval_set, confidence_level
