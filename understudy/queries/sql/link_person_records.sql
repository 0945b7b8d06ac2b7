WITH RECURSIVE identifiers AS (
    SELECT id, lower({{trimmed_value}}) AS identifier
    FROM (SELECT id, mail AS value FROM contacts) WHERE contains(value, '@')
    UNION ALL
    SELECT id, right(digits, 9)
    FROM (SELECT id, regexp_replace(telefone, '[^0-9]', '', 'g') AS digits FROM contacts)
    WHERE length(digits) >= 9
), shared AS (
    SELECT * FROM identifiers QUALIFY count(*) OVER (PARTITION BY identifier) <= 10
), reachable(id, other) AS (
    SELECT id, id FROM contacts
    UNION
    SELECT r.id, b.id
    FROM reachable r JOIN shared a ON a.id = r.other JOIN shared b USING (identifier)
)
SELECT id, min(other) AS person_id, count(*) AS n_records
FROM reachable
GROUP BY id
