-- Where the life of each cell ended, and its latest health.
-- uses: state_of_health
WITH marked AS (
    SELECT *, min(cycle_index) FILTER (soh < 0.8e0) OVER (PARTITION BY series, cell_id) AS eol_cycle
    FROM state_of_health
    WHERE status = 'ok'
)
SELECT series, cell_id, eol_cycle, max(soh) FILTER (cycle_index = eol_cycle) AS eol_soh,
       max(cycle_index) AS last_cycle, arg_max(soh, cycle_index) AS last_soh,
       count(*) FILTER (cycle_index > eol_cycle AND soh >= 0.8e0) AS n_recovered
FROM marked
GROUP BY series, cell_id, eol_cycle
