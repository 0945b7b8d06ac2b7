SELECT table_schema, table_name, column_name, unnest({{keyword_flags}})
FROM column_catalog
