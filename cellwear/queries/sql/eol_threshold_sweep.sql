-- Lives and labelled rows per series under five end-of-life thresholds.
-- uses: state_of_health
WITH repeated AS (
    SELECT *, unnest([70, 75, 80, 85, 90])::BIGINT AS threshold_pct FROM state_of_health WHERE status = 'ok'
), marked AS (
    SELECT *, min(cycle_index) FILTER (soh < threshold_pct / 100)
                  OVER (PARTITION BY series, cell_id, threshold_pct) AS eol_cycle
    FROM repeated
), cells AS (
    SELECT series, cell_id, threshold_pct, eol_cycle, count(*) AS n_rows
    FROM marked
    WHERE eol_cycle IS NULL OR cycle_index <= eol_cycle
    GROUP BY ALL
)
SELECT series, threshold_pct, count(*) AS n_cells, count(eol_cycle) AS n_reached, avg(eol_cycle) AS mean_eol_cycle,
       count(*) FILTER (n_rows >= 50) AS n_accepted,
       coalesce(sum(n_rows) FILTER (n_rows >= 50 AND eol_cycle IS NOT NULL), 0)::BIGINT AS n_labelled_rows
FROM cells
GROUP BY series, threshold_pct
