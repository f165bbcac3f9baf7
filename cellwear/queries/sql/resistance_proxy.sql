-- Ohms at the first change of current in each cycle.
-- uses: readings
WITH neighbours AS (
    SELECT series, cell_id, cycle_index, row_number() OVER logged AS place,
           current_a - lag(current_a) OVER logged AS amperes, voltage_v - lag(voltage_v) OVER logged AS volts
    FROM readings
    WHERE isfinite(current_a) AND isfinite(voltage_v)
    WINDOW logged AS (PARTITION BY series, cell_id, cycle_index ORDER BY file_id, row_seq)
), first_changes AS (
    SELECT series, cell_id, cycle_index, arg_min(abs(volts / amperes), place) AS internal_resistance_proxy
    FROM neighbours
    WHERE abs(amperes) > 0.01e0
    GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT series, cell_id, cycle_index FROM readings)
LEFT JOIN first_changes USING (series, cell_id, cycle_index)
