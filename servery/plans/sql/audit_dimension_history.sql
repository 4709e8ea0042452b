WITH versions AS (
    SELECT *,
           end_date = TIMESTAMP '2999-12-31' AS is_open,
           max(end_date) OVER (PARTITION BY dimension, chain ORDER BY from_date, member_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM {chained_versions}
    WHERE member_id >= 0
), findings AS (
    SELECT *, 'empty' AS finding FROM versions WHERE end_date <= from_date
    UNION ALL SELECT *, 'overlap' FROM versions WHERE from_date < reach
    UNION ALL SELECT *, 'gap' FROM versions WHERE from_date > reach
    UNION ALL SELECT v.*, 'duplicate_key' FROM versions v SEMI JOIN versions o
        ON v.is_open AND o.is_open AND o.dimension = v.dimension AND o.natural_key = v.natural_key
        AND o.member_id <> v.member_id
)
SELECT dimension, member_id, strftime(from_date, '%Y-%m-%d %H:%M:%S') AS from_date, finding
FROM findings
