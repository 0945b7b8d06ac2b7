WITH sizes(table_name, n_rows) AS (
    SELECT 'support_tickets', count(*) FROM support_tickets
    UNION ALL SELECT 'contacts', count(*) FROM contacts
    UNION ALL SELECT 'employees', count(*) FROM employees
    UNION ALL SELECT 'projects', count(*) FROM projects
    UNION ALL SELECT 'reviews', count(*) FROM reviews
    UNION ALL SELECT 'legacy_records', count(*) FROM legacy_records
)
SELECT table_name, count(*)::INT AS n_columns, any_value(n_rows) AS n_rows
FROM column_catalog LEFT JOIN sizes USING (table_name)
WHERE table_schema = 'public' AND table_type = 'BASE TABLE'
GROUP BY table_name
