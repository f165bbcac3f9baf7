-- The leaf that each cycle reaches in each deployed tree.
-- uses: scoring_features
WITH RECURSIVE inputs AS (
    UNPIVOT (SELECT series, cell_id, cycle_index AS cycle_no, COLUMNS(* EXCLUDE (series, cell_id))::DOUBLE
             FROM scoring_features)
    ON COLUMNS(* EXCLUDE (series, cell_id, cycle_no)) INTO NAME feature VALUE reading
), walk AS (
    SELECT series, cell_id, cycle_index AS cycle_no, rul,
           unnest((SELECT list(DISTINCT tree_no) FROM tree_nodes)) AS tree_no, 0::BIGINT AS node_no
    FROM scoring_features
    UNION ALL
    SELECT series, cell_id, cycle_no, rul, tree_no, if(coalesce(reading < threshold, missing_left), left_no, right_no)
    FROM walk JOIN tree_nodes USING (tree_no, node_no) LEFT JOIN inputs USING (series, cell_id, cycle_no, feature)
    WHERE left_no != -1
)
SELECT series, cell_id, cycle_no AS cycle_index, rul, tree_no, leaf_value, model_version
FROM walk JOIN tree_nodes USING (tree_no, node_no)
WHERE left_no = -1
