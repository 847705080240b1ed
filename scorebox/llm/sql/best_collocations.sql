WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), occurrences AS (
    SELECT lang, size,
           unnest([array_to_string(words[i : i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
), counts AS (
    SELECT lang, phrase, size, count(*) AS a, string_split(phrase, ' ') AS words
    FROM occurrences GROUP BY lang, phrase, size HAVING a >= 30
), weakest AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, tail.a AS r,
           (2000000::HUGEINT * c.a // (head.a + tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM counts) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), inner_phrases AS (
    SELECT lang, a,
           unnest([array_to_string(words[i : i + shorter - 1], ' ')
                   FOR i IN range(1, size - shorter + 2)]) AS phrase
    FROM (SELECT *, unnest(range(2, size)) AS shorter FROM counts)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest w
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    FROM inner_phrases i WHERE i.lang = w.lang AND i.phrase = w.phrase AND 100 * i.a >= 80 * w.a
)
QUALIFY rank <= 2000
