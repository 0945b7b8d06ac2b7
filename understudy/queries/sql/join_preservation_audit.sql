-- Two addresses get one pseudonym exactly if they are equal once trimmed.
WITH links(link, left_table, right_table) AS (
    VALUES ('tickets_contacts', 'support_tickets', 'contacts'),
           ('reviews_contacts', 'reviews', 'contacts'),
           ('changes_tickets', 'ticket_changes', 'support_tickets')
), cells(table_name, value) AS (
    SELECT 'support_tickets', requester_correio FROM support_tickets
    UNION ALL SELECT 'contacts', mail FROM contacts
    UNION ALL SELECT 'reviews', reviewer_contact FROM reviews
    UNION ALL SELECT 'ticket_changes', requester_correio FROM ticket_changes
), counted AS (
    SELECT table_name, value, count(*) AS n,
           CASE WHEN contains(value, '@')
                THEN regexp_replace(value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                ELSE value END AS original
    FROM cells GROUP BY table_name, value
), pairs AS (
    SELECT l.table_name AS left_table, r.table_name AS right_table,
           l.value = r.value AS joined_before, l.n * r.n AS n
    FROM counted l JOIN counted r USING (original)
)
SELECT link,
       coalesce(sum(n) FILTER (joined_before), 0)::BIGINT AS pairs_before,
       coalesce(sum(n), 0)::BIGINT AS pairs_after,
       0::BIGINT AS pairs_lost,
       coalesce(sum(n) FILTER (NOT joined_before), 0)::BIGINT AS pairs_gained
FROM links LEFT JOIN pairs USING (left_table, right_table)
GROUP BY link
