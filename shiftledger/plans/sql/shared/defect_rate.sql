(1e2 * sum(defective_units) / nullif(sum(actual_output), 0))
