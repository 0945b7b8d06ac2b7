WITH cells(table_name, column_name, value) AS (
    SELECT 'contacts', 'telefone', telefone FROM contacts
    UNION ALL SELECT 'legacy_records', 'field3', field3 FROM legacy_records
    UNION ALL SELECT 'legacy_records', 'whatsapp', whatsapp FROM legacy_records
), trimmed AS (
    SELECT *, {{trimmed_value}} AS phone FROM cells WHERE value IS NOT NULL
)
SELECT table_name, column_name,
       len(regexp_extract_all(phone, '\p{Nd}'))::INT AS n_digits,
       starts_with(phone, '+') AS has_plus,
       contains(phone, ' ') AS has_space,
       contains(phone, '-') AS has_dash,
       contains(phone, '(') AS has_paren,
       n_digits >= 8 AS is_valid,
       count(*) AS cells
FROM trimmed
GROUP BY ALL
