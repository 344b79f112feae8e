(sum(downtime_min) / 60)
