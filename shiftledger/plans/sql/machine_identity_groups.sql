WITH RECURSIVE seen AS (
    SELECT DISTINCT machine_id, machine_name FROM production_records WHERE machine_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.machine_id AS source, b.machine_id AS target
    FROM seen a JOIN seen b USING (machine_name)),
reached(machine_id, other) AS (
    SELECT DISTINCT machine_id, machine_id FROM seen
    UNION
    SELECT machine_id, target FROM reached JOIN links ON source = other),
members AS (SELECT machine_id, min(other) AS group_id FROM reached GROUP BY machine_id)
SELECT machine_id, group_id, group_ids, group_names
FROM members
JOIN (SELECT group_id, count(DISTINCT machine_id) AS group_ids,
             count(DISTINCT machine_name) AS group_names
      FROM members JOIN seen USING (machine_id)
      GROUP BY group_id) USING (group_id)
