-- Each member's row with the greatest from_date.
SELECT *
FROM dim_versions
QUALIFY from_date = max(from_date) OVER (PARTITION BY dimension, member_id)
