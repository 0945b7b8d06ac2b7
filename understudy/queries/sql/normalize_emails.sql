WITH cleaned AS (
    SELECT id, mail,
           CASE WHEN contains(compact, '@')
                THEN lower(translate(split_part(compact, '@', 1),
                                     'áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ-',
                                     'aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN'))
                     || substr(compact, strpos(compact, '@'))
                ELSE compact END AS normalized
    FROM (SELECT *, replace(mail, ' ', '') AS compact FROM contacts)
)
SELECT id, normalized, normalized IS DISTINCT FROM mail AS changed FROM cleaned
