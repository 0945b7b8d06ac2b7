SELECT table_name, column_name, veto_hit, name_hit,
       count(*)::INT AS sampled,
       count_if(votes_name)::INT AS hits,
       NOT veto_hit AND (name_hit OR 10 * hits > 4 * sampled) AS is_name
FROM {{votes}}
WHERE sample_rank <= 10
GROUP BY table_name, column_name, veto_hit, name_hit
