-- A set of columns is a bit mask. It identifies the rows unless two different rows agree on it.
WITH all_rows AS (
    SELECT 'support_tickets' AS table_name, to_json(t) AS content FROM support_tickets t
    UNION ALL SELECT 'contacts', to_json(t) FROM contacts t
    UNION ALL SELECT 'employees', to_json(t) FROM employees t
    UNION ALL SELECT 'projects', to_json(t) FROM projects t
    UNION ALL SELECT 'reviews', to_json(t) FROM reviews t
    UNION ALL SELECT 'legacy_records', to_json(t) FROM legacy_records t
), different_rows AS MATERIALIZED (
    SELECT *, json_keys(content) AS names, count(*) AS copies, row_number() OVER () AS row_no
    FROM all_rows
    GROUP BY table_name, content
), cells AS MATERIALIZED (
    SELECT table_name, row_no, copies, 1 << position AS bit,
           content ->> names[position + 1] AS value
    FROM (SELECT *, unnest(range(len(names))) AS position FROM different_rows)
), agreements AS (
    SELECT DISTINCT a.table_name, bit_or(a.bit) AS agreed
    FROM cells a
    JOIN cells b ON a.table_name = b.table_name AND a.bit = b.bit
        AND a.value IS NOT DISTINCT FROM b.value AND a.row_no < b.row_no
    GROUP BY a.table_name, a.row_no, b.row_no
), column_sets AS (
    SELECT *, unnest(range(1, 1 << len(names))) AS mask
    FROM (SELECT table_name, names, max(copies) = 1 AS is_unique FROM different_rows GROUP BY ALL)
), identifying AS MATERIALIZED (
    FROM column_sets s
    ANTI JOIN agreements a ON a.table_name = s.table_name AND a.agreed & s.mask = s.mask
), null_patterns AS (
    SELECT table_name, copies, bit_or(bit) AS nulls
    FROM cells WHERE value IS NULL
    GROUP BY table_name, row_no, copies
)
SELECT table_name,
       array_to_string(list_filter(names, lambda name, n: (mask >> (n - 1)) & 1 = 1), ',')
           AS key_columns,
       bit_count(mask)::INT AS n_columns,
       (SELECT coalesce(sum(copies), 0) FROM null_patterns p
        WHERE p.table_name = s.table_name AND p.nulls & s.mask > 0)::BIGINT AS null_rows,
       is_unique
FROM identifying s
ANTI JOIN identifying part
    ON part.table_name = s.table_name AND part.mask != s.mask AND part.mask & s.mask = part.mask
