SELECT column_name, level_name, count(*) FILTER (in_train) AS train_rows,
    count(*) FILTER (NOT in_train) AS test_rows,
    train_rows / nullif((SELECT count(*) FROM forms WHERE in_train), 0) AS train_share,
    test_rows / nullif((SELECT count(*) FROM forms WHERE NOT in_train), 0) AS test_share,
    CASE WHEN test_rows = 0 THEN 'train_only' WHEN train_rows = 0 THEN 'test_only' ELSE 'both' END
        AS found_in
FROM form_levels WHERE stated GROUP BY column_name, level_name
