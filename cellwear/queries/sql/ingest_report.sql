-- What each filter of ingestion leaves of every cell.
-- uses: state_of_health, extract_cycles
WITH delivered AS (
    SELECT series, cell_id, count(*) AS n_samples, count(DISTINCT file_id) AS n_files
    FROM cell_samples JOIN cell_series USING (series)
    GROUP BY ALL
), cleaned AS (
    SELECT series, cell_id, count(*) AS discharged, count(soh) AS plausible FROM state_of_health GROUP BY ALL
), labelled AS (
    SELECT series, cell_id, count(*) AS kept, count(rul) AS labels FROM extract_cycles GROUP BY ALL
)
SELECT series, cell_id, n_samples, n_files, coalesce(discharged, 0) AS n_discharge_cycles,
       coalesce(plausible, 0) AS n_plausible, coalesce(kept, 0) AS n_cycles,
       coalesce(labels, 0) > 0 AS reached_eol, n_cycles >= 50 AS accepted
FROM delivered LEFT JOIN cleaned USING (series, cell_id) LEFT JOIN labelled USING (series, cell_id)
