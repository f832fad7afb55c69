-- Reported cells with the parsed value.
SELECT entity_id, period, indicator, raw, {{parse(raw)}} AS value, n_rows FROM cells
