WITH {{cells}}, {{obs}}
SELECT entity_id, period, indicator, raw, value, n_rows FROM obs
