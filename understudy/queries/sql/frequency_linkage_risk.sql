-- Pseudonyms are as frequent as the trimmed originals, whatever the secret.
WITH cells(table_name, value) AS (
    SELECT 'support_tickets', requester_correio FROM support_tickets
    UNION ALL SELECT 'reviews', reviewer_contact FROM reviews
), frequencies AS (
    SELECT table_name, count(*) AS frequency
    FROM cells
    WHERE contains(value, '@')
    GROUP BY table_name, regexp_replace(value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
)
SELECT table_name, frequency,
       count(*) AS n_pseudonyms, frequency * count(*) AS cells, count(*) = 1 AS singled_out
FROM frequencies
GROUP BY table_name, frequency
