SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line_no))::INTEGER AS record_no,
    line_no, line_text
FROM bureau_csv_lines WHERE line_no <> 1 AND line_text <> '' QUALIFY record_no <= 10000
