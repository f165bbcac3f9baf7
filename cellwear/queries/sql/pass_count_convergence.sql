-- How estimates and bounds settle as passes are added.
-- uses: finite_draws
WITH estimates AS (
    SELECT draw_set_id, model_version, n_passes, avg(draw) AS centre, quantile_cont(draw, 0.05) AS lower_bound,
           quantile_cont(draw, 0.95) AS upper_bound
    FROM (SELECT *, unnest([10, 25, 50, 100])::BIGINT AS n_passes FROM finite_draws WHERE n_finite >= 100)
    WHERE pass_no <= n_passes
    GROUP BY ALL
)
SELECT early.model_version, early.n_passes, count(*) AS n_rows,
       avg(early.upper_bound - early.lower_bound) AS mean_width, avg(abs(early.centre - settled.centre)) AS mean_shift,
       avg(abs(early.lower_bound - settled.lower_bound)) AS lower_shift,
       avg(abs(early.upper_bound - settled.upper_bound)) AS upper_shift
FROM estimates AS early JOIN estimates AS settled USING (draw_set_id)
WHERE settled.n_passes = 100
GROUP BY ALL
