-- Logged predictions that can be judged, with their error.
SELECT *, y_pred - y_true AS miss,
       CASE WHEN isfinite(lower_bound) AND isfinite(upper_bound)
            THEN (y_true BETWEEN lower_bound AND upper_bound)::INT END AS covered
FROM prediction_log
WHERE isfinite(y_true) AND isfinite(y_pred)
