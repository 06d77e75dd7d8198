-- A row for the label and for each lag of every row of model input.
SELECT split, id, market_id, variable, value
FROM ({{both_splits}}) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('pickups')))
