-- Five expanding-window folds within each cell.
-- uses: feature_matrix
WITH numbered AS (
    SELECT series, cell_id, cycle_index, count(*) OVER (PARTITION BY series, cell_id) AS n,
           row_number() OVER (PARTITION BY series, cell_id ORDER BY cycle_index) - 1 AS place
    FROM feature_matrix
)
SELECT series, cell_id, cycle_index, fold, if(place < n - (5 - fold) * (n // 6), 'train', 'valid') AS fold_role
FROM (SELECT *, unnest(range(5)) AS fold FROM numbered)
WHERE n >= 6 AND place < n - (4 - fold) * (n // 6)
