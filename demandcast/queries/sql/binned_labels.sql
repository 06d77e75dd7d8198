-- Each bin of the label with its edges and the weekdays of its rows.
WITH ends AS (
    SELECT min(target_pickups)::HUGEINT AS low, max(target_pickups) - low AS span FROM model_train_rows
), bins AS (
    SELECT *, unnest(range(1, if(span = 0, 2, 11)))::INT AS bin FROM ends WHERE low IS NOT NULL
), placed AS (
    SELECT id, target_pickup_dw, if(span = 0, 1, least(10, 1 + 10 * (target_pickups - low) // span)) AS place
    FROM model_train_rows, ends
    WHERE target_pickups IS NOT NULL
)
SELECT bin, low + span * (bin - 1) / 10 AS bin_low, low + span * bin / 10 AS bin_high, id, target_pickup_dw
FROM bins LEFT JOIN placed ON bin = place
