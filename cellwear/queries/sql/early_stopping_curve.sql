-- The validation error tree by tree, until 50 trees in a row fail to improve it.
-- uses: leaves_reached, split_named_cells
WITH staged AS (
    SELECT tree_no, sum(leaf_value) OVER (PARTITION BY series, cell_id, cycle_index ORDER BY tree_no) - rul AS miss
    FROM leaves_reached JOIN split_named_cells USING (series, cell_id, cycle_index)
    WHERE split = 'validation' AND rul IS NOT NULL
), curve AS (
    SELECT tree_no, rmse, (min({'rmse': rmse, 'tree_no': tree_no}) OVER (ORDER BY tree_no)).tree_no AS best_so_far
    FROM (SELECT tree_no, sqrt(avg(miss * miss)) AS rmse FROM staged GROUP BY tree_no)
)
SELECT tree_no, rmse, tree_no = max(best_so_far) OVER () AS is_best
FROM curve
WHERE tree_no <= (SELECT coalesce(min(tree_no) FILTER (tree_no - best_so_far = 50), max(tree_no)) FROM curve)
