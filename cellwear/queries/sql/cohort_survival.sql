-- The Kaplan-Meier curve of each series.
WITH lives AS (
    SELECT series, bool_or(soh < 0.8e0) AS failed,
           coalesce(min(cycle_index) FILTER (soh < 0.8e0), max(cycle_index)) AS life
    FROM stored_cycles
    GROUP BY series, cell_id
), exits AS (
    SELECT series, life AS cycle_index, any_value(at_risk) AS n_at_risk, count(*) FILTER (failed) AS n_failed,
           count(*) FILTER (NOT failed) AS n_censored
    FROM (SELECT *, count(*) OVER (PARTITION BY series ORDER BY life DESC) AS at_risk FROM lives)
    GROUP BY series, life
)
SELECT *, product(1 - n_failed / n_at_risk) OVER (PARTITION BY series ORDER BY cycle_index) AS survival FROM exits
