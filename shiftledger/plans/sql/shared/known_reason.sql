coalesce(downtime_reason IN (SELECT reason_name FROM dim_downtime_reason), false)
