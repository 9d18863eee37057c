WITH states AS (
    SELECT line_id, instance_id, window_failures >= 5 AS failing,
           lag(window_failures >= 5, 1, false) OVER (PARTITION BY instance_id ORDER BY line_id) AS was_failing
    FROM {{rolling_failures}}
)
SELECT line_id, instance_id, if(failing, 'RAISED', 'CLEARED') AS alert,
       CAST(count(*) FILTER (failing) OVER (PARTITION BY instance_id ORDER BY line_id) AS INTEGER) AS alert_no,
       logged_at
FROM states JOIN {{log_entries}} USING (line_id, instance_id)
WHERE failing != was_failing
