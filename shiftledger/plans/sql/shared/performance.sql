(1e2 * sum(actual_output) / nullif(sum(ideal), 0))
