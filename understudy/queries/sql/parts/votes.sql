-- Each distinct value with the classes that it votes for, and its column's keyword flags.
WITH given AS (
    SELECT list(DISTINCT word) FROM name_lexicon WHERE kind = 'given'
), examined AS (
    SELECT *,
           regexp_extract_all(value, '[^\pZ\t-\r\x85]+') AS words,
           length(value) <= 150 AND list_has_any(regexp_extract_all(value, '\pL+'), (FROM given))
               AS mentions_person
    FROM {{ranked_values}}
)
SELECT table_name, column_name, value, sample_rank, mentions_person, unnest({{keyword_flags}}),
       regexp_matches(value, '^\w[\w.%+-]*@[A-Za-z0-9.-]+\.[A-Za-z]{2,}([^\pL\pN_]|$)')
           AS votes_email,
       NOT contains(value, '@')
           AND regexp_matches(value, '\p{Nd}{3}([\pZ\t-\r\x85-]?\p{Nd}{3}){2}') AS votes_phone,
       mentions_person OR (
           length(value) BETWEEN 3 AND 150 AND len(words) BETWEEN 2 AND 5
           AND 2 * len([w FOR w IN words IF regexp_matches(w, '^\p{Lu}')]) >= len(words)
       ) AS votes_name
FROM examined
