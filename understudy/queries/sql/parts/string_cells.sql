-- Every cell of every string column of the database, nulls included.
SELECT * EXCLUDE (created_at) FROM {{dated_cells}}
