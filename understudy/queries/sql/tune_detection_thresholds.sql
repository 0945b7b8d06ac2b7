-- Every setting classifies every example: one column's sample within one month.
WITH monthly AS (
    SELECT DISTINCT table_name, column_name, date_trunc('month', created_at) AS month, value
    FROM {{dated_cells}}
    WHERE value IS NOT NULL AND column_name NOT IN ('field4', 'contact')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, column_name, month ORDER BY sample_rank)
               AS place
    FROM monthly JOIN {{votes}} USING (table_name, column_name, value)
), examples AS (
    SELECT table_name,
           CASE WHEN column_name IN ('requester_nome', 'assigned_to_person', 'pessoa', 'full_name',
                         'owner_nombre', 'reviewer', 'field1', 'field5', 'middle_name') THEN 'name'
                WHEN column_name IN ('requester_correio', 'reviewer_contact', 'field2')
                         OR contains(column_name, 'mail') THEN 'email'
                WHEN column_name IN ('telefone', 'field3', 'whatsapp') THEN 'phone' END AS truth,
           count(*) AS sampled,
           count_if(votes_email) AS email_hits,
           count_if(votes_phone) AS phone_hits,
           count_if(votes_name AND place <= 10) AS name_hits
    FROM ranked
    WHERE place <= 100
    GROUP BY table_name, column_name, month
), mistakes AS (
    SELECT table_name, email_pct, phone_pct, name_pct,
           count(*) AS n,
           count_if(truth IS DISTINCT FROM
               CASE WHEN 100 * email_hits > email_pct * sampled THEN 'email'
                    WHEN 100 * phone_hits > phone_pct * sampled THEN 'phone'
                    WHEN 100 * name_hits > name_pct * least(sampled, 10) THEN 'name' END) AS wrong
    FROM examples, range(10, 100, 10) e(email_pct), range(10, 100, 10) p(phone_pct),
         range(10, 100, 10) n(name_pct)
    GROUP BY ALL
), scored AS (
    SELECT held_out, email_pct, phone_pct, name_pct,
           abs(email_pct - 50) + abs(phone_pct - 50) + abs(name_pct - 40) AS distance,
           sum(wrong) FILTER (table_name != held_out) AS on_others,
           sum(n) FILTER (held_out IN (table_name, '*'))::BIGINT AS n_examples,
           sum(wrong) FILTER (held_out IN (table_name, '*'))::BIGINT AS errors
    FROM mistakes, (SELECT table_name FROM examples UNION SELECT '*') folds(held_out)
    GROUP BY ALL
)
SELECT held_out, email_pct::INT AS email_pct, phone_pct::INT AS phone_pct,
       name_pct::INT AS name_pct, n_examples, errors,
       arg_min(errors, distance) OVER (PARTITION BY held_out) AS default_errors
FROM scored
QUALIFY row_number() OVER (
    PARTITION BY held_out ORDER BY on_others, distance, email_pct, phone_pct, name_pct) = 1
