WITH cleaned AS (
    SELECT lower({{trimmed_value}}) AS name, bool_or(on_file) AS is_known, count(*) AS tickets
    FROM (
        SELECT pessoa AS value, true AS on_file FROM contacts
        UNION ALL
        SELECT requester_nome, false FROM support_tickets
    )
    GROUP BY name
    HAVING length(name) >= 8
), cuts AS (
    -- Each name around every gap of no character or of one.
    SELECT *, left(name, place) AS head, substr(name, place + gap + 1) AS tail
    FROM (SELECT *, unnest(range(length(name) + 1)) AS place FROM cleaned), range(2) gaps(gap)
)
SELECT DISTINCT variant.name AS variant, known.name AS known_name, variant.tickets
FROM cuts variant JOIN cuts known USING (head, tail)
WHERE known.is_known AND NOT variant.is_known
