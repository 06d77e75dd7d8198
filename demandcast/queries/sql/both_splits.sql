SELECT 'train' AS split, * FROM model_train_rows
UNION ALL
SELECT 'test', * FROM model_test_rows
