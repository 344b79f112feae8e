SELECT *, (rank() OVER (PARTITION BY machine_name ORDER BY round(oee_pct, 4) DESC NULLS LAST))::INT
              AS shift_rank
FROM (SELECT machine_name, shift_name, $oee AS oee_pct
      FROM $rated_facts JOIN dim_shift USING (shift_sk)
      GROUP BY machine_name, shift_name)
