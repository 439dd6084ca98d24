SELECT * FROM (SELECT file_id, line_no, verdict FROM delivered_verdicts)
LEFT JOIN delivered_reports USING (file_id, line_no)
