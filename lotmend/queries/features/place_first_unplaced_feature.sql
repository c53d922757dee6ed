SELECT id, standard_feature_id,
       CASE WHEN changed THEN top + 1 ELSE position_number END AS position_number, changed
FROM (
    SELECT *, CAST(max(coalesce(position_number, 0)) OVER product AS BIGINT) AS top,
           standard_feature_id IS NOT NULL AND id IS NOT DISTINCT FROM
               min(id) FILTER (coalesce(position_number, 0) = 0) OVER product AS changed
    FROM features
    WINDOW product AS (PARTITION BY standard_feature_id)
)
