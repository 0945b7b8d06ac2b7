WITH counted AS (
    SELECT id, pessoa,
           len(words)::INT AS n_words,
           len(list_filter(words, lambda word: regexp_matches(word, '^\p{Lu}')))::INT
               AS n_capitalized
    FROM (SELECT *, regexp_extract_all(pessoa, '[^\pZ\t-\r\x85]+') AS words FROM contacts)
)
SELECT * FROM counted
WHERE length(pessoa) BETWEEN 3 AND 150 AND n_words BETWEEN 2 AND 5 AND 2 * n_capitalized >= n_words
