SELECT table_name, column_name,
       any_value(phone_hit AND NOT email_hit) AS keyword_hit,
       count(*)::INT AS sampled,
       count_if(votes_phone)::INT AS hits,
       keyword_hit OR 2 * hits > sampled AS is_phone
FROM {{votes}}
WHERE sample_rank <= 100
GROUP BY table_name, column_name
