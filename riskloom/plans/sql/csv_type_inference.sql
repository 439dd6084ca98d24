SELECT file_id, field_no::INTEGER AS field_no,
    CASE
        WHEN count(bigints[field_no]) = count(*) THEN 'bigint'
        WHEN count(doubles[field_no]) = count(texts[field_no]) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(texts[field_no]) AS value_count, count(*) - value_count AS null_count
FROM (SELECT *, unnest(range(1, 17)) AS field_no FROM delivered_fields)
WHERE well_quoted AND len(texts) <= 16 GROUP BY file_id, field_no
