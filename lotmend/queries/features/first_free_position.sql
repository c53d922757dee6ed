WITH ordered AS (
    SELECT standard_feature_id, list(CAST(position_number AS BIGINT) ORDER BY id) AS held
    FROM features
    WHERE standard_feature_id IS NOT NULL AND position_number IS NOT NULL
    GROUP BY standard_feature_id
), runs AS (
    SELECT *,
           coalesce(list_position(list_transform(held, lambda v, i: v = held[1] + i - 1), false) - 1,
                    len(held)) AS run_length,
           CAST(list_sum(held[1:run_length]) AS BIGINT) AS run_sum
    FROM ordered
)
SELECT standard_feature_id, run_length, run_sum,
       list_filter(generate_series(run_sum, run_sum + len(held)),
                   lambda v: NOT list_contains(held, v))[1] AS first_free
FROM runs
