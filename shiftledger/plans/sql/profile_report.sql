FROM ($profile_shape)
UNION ALL FROM ($profile_nulls)
UNION ALL FROM ($profile_duplicates)
UNION ALL FROM ($profile_date_range)
UNION ALL FROM ($profile_cardinality)
UNION ALL FROM ($profile_ranges)
UNION ALL FROM ($profile_sentinel)
