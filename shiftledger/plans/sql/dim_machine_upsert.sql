WITH latest AS (
    SELECT machine_id,
           last(struct_pack(machine_name, machine_type, theoretical_max_output) ORDER BY record_id)
               AS reported
    FROM production_records WHERE $machine_fits GROUP BY machine_id),
stored AS (
    SELECT machine_id, machine_sk AS old_sk,
           struct_pack(machine_name, machine_type, theoretical_max_output) AS known
    FROM dim_machine)
SELECT coalesce(old_sk, coalesce(max(old_sk) OVER (), 0)
                        + row_number() OVER (PARTITION BY old_sk ORDER BY machine_id)) AS machine_sk,
       machine_id, unnest(coalesce(reported, known)),
       CASE WHEN old_sk IS NULL THEN 'inserted'
            WHEN reported IS NULL OR reported = known THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM stored FULL JOIN latest USING (machine_id)
