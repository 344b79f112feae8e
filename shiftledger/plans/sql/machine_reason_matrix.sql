SELECT machine_id,
       sum(if(reason_name = 'Unplanned Breakdown', hours, 0)) AS unplanned_breakdown_hours,
       sum(if(reason_name = 'Material Shortage', hours, 0)) AS material_shortage_hours,
       sum(if(reason_name = 'Planned Maintenance', hours, 0)) AS planned_maintenance_hours,
       sum(if(reason_name = 'Power Failure', hours, 0)) AS power_failure_hours,
       sum(if(reason_name = 'Quality Check Hold', hours, 0)) AS quality_check_hold_hours,
       sum(if(reason_name = 'Operator Absence', hours, 0)) AS operator_absence_hours,
       sum(if(reason_name = 'Tool Change', hours, 0)) AS tool_change_hours
FROM (SELECT *, downtime_min / 60 AS hours FROM $wide_facts)
GROUP BY machine_id
