-- Every cell of every string column of the database, nulls included, with the time of its row.
SELECT 'support_tickets' AS table_name, column_name, value, created_at FROM support_tickets
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (id, created_at)))
UNION ALL
SELECT 'contacts' AS table_name, column_name, value, created_at FROM contacts
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (id, created_at)))
UNION ALL
SELECT 'employees' AS table_name, column_name, value, created_at FROM employees
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (id, created_at)))
UNION ALL
SELECT 'projects' AS table_name, column_name, value, created_at FROM projects
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (id, created_at)))
UNION ALL
SELECT 'reviews' AS table_name, column_name, value, created_at FROM reviews
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (id, rating, created_at)))
UNION ALL
SELECT 'legacy_records' AS table_name, column_name, value, created_at FROM legacy_records
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (id, order_number, created_at)))
