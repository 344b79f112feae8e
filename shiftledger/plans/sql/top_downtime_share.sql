SELECT * EXCLUDE (in_top_k) FROM ($downtime_concentration) WHERE in_top_k
