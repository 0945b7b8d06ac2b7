WITH cells(table_name, column_name, id, cell_value) AS (
    SELECT 'support_tickets', 'description', id, description FROM support_tickets
    UNION ALL SELECT 'contacts', 'observacoes', id, observacoes FROM contacts
    UNION ALL SELECT 'projects', 'collaborator_emails', id, collaborator_emails FROM projects
    UNION ALL SELECT 'projects', 'notes', id, notes FROM projects
    UNION ALL SELECT 'reviews', 'review_text', id, review_text FROM reviews
)
SELECT * FROM cells WHERE cell_value IS NOT NULL
