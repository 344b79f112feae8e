FROM checks
UNION ALL
SELECT 'verdict', '*', count(*), 0, count(*) = 0 FROM checks WHERE NOT passed
