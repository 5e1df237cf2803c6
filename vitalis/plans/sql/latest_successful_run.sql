SELECT pipeline_name, arg_max(run_id, (completed_at, run_id)) AS run_id, max(completed_at) AS completed_at
FROM run_log WHERE status = 'SUCCESS' AND completed_at IS NOT NULL GROUP BY pipeline_name
