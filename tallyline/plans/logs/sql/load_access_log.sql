SELECT line_id, instance_id, request_id IS NOT NULL AS is_entry, entry.* EXCLUDE (line_id, instance_id),
       if(request_id IS NULL, line_text, NULL) AS corrupt_line
FROM access_log LEFT JOIN {{log_entries}} AS entry USING (line_id, instance_id)
