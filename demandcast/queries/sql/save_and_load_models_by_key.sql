WITH store AS (
    SELECT DISTINCT ON (model_key) * FROM saved_models WHERE length(model_key) <= 999 ORDER BY saved_at, model_id
)
SELECT request.model_id,
       CASE WHEN store.model_id IS NULL THEN 'bad_key'
            WHEN store.model_id = request.model_id THEN 'stored' ELSE 'duplicate_key' END AS status,
       store.model_id AS loaded_model_id, store.coefficients.lag_weights AS loaded_lag_weights
FROM saved_models request LEFT JOIN store USING (model_key)
