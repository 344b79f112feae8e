(1e2 * sum(good_units) / nullif(sum(actual_output), 0))
