coalesce(length(machine_id) <= 10 AND length(machine_name) <= 50 AND length(machine_type) <= 50
         AND theoretical_max_output IS NOT NULL, false)
