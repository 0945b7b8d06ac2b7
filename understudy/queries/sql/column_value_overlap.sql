WITH folded AS (
    SELECT DISTINCT table_name || '.' || column_name AS holder, lower({{trimmed_value}}) AS folded
    FROM {{string_cells}}
), sets AS (
    SELECT *, count(*) OVER (PARTITION BY holder) AS size FROM folded WHERE folded != ''
)
SELECT a.holder AS column_a, b.holder AS column_b, a.size AS values_a,
       count(*) AS shared_values, count(*) / a.size AS containment
FROM sets a JOIN sets b ON a.folded = b.folded AND a.holder != b.holder
GROUP BY a.holder, b.holder, a.size
