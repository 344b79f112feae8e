SELECT fact_sk, full_date, machine_id, machine_name, machine_type, theoretical_max_output,
       shift_name, reason_name, reason_category, controllable, $fact_measures
FROM $wide_facts
