SELECT table_name, column_name,
       any_value(email_hit) AS keyword_hit,
       count(*)::INT AS sampled,
       count_if(votes_email)::INT AS hits,
       keyword_hit OR 2 * hits > sampled AS is_email
FROM {{votes}}
WHERE sample_rank <= 100
GROUP BY table_name, column_name
