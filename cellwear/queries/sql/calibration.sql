-- Coverage of dropout intervals against their target.
-- uses: finite_draws
WITH intervals AS (
    SELECT model_version, y_true, unnest([50, 80, 90, 95, 99])::BIGINT AS confidence_pct,
           unnest(quantile_cont(draw, [0.25, 0.1, 0.05, 0.025, 0.005])) AS lower_bound,
           unnest(quantile_cont(draw, [0.75, 0.9, 0.95, 0.975, 0.995])) AS upper_bound
    FROM finite_draws
    WHERE isfinite(y_true)
    GROUP BY draw_set_id, model_version, y_true
)
SELECT model_version, confidence_pct, count(*) AS n_rows,
       avg((y_true BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9)::INT) AS coverage,
       coverage - confidence_pct / 100 AS gap, avg(upper_bound - lower_bound) AS mean_width
FROM intervals
GROUP BY model_version, confidence_pct
