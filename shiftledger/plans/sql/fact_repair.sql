WITH flagged AS (
    SELECT *, NOT (date_key IN (SELECT date_key FROM dim_date)
                   AND machine_sk IN (SELECT machine_sk FROM dim_machine)
                   AND shift_sk IN (SELECT shift_sk FROM dim_shift)
                   AND reason_sk IN (SELECT reason_sk FROM dim_downtime_reason)) AS orphan
    FROM fact_oee_daily),
keyed AS (
    SELECT *, row_number() OVER (
                  PARTITION BY orphan, fact_sk
                  ORDER BY date_key, machine_sk, shift_sk, reason_sk, $fact_measures) > 1 AS repeated
    FROM flagged)
SELECT * EXCLUDE (orphan, repeated),
       CASE WHEN orphan THEN 'orphan'
            WHEN repeated THEN 'repeated_key'
            WHEN fact_sk < max(fact_sk) OVER (
                PARTITION BY orphan, repeated, date_key, machine_sk, shift_sk) THEN 'superseded'
            ELSE 'kept' END AS outcome
FROM keyed
