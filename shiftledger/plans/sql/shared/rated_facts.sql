(SELECT *, $ideal AS ideal FROM fact_oee_daily JOIN dim_machine USING (machine_sk))
