WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(words) || ' ' || unnest(words[2:]) || ' ' || unnest(words[3:]) AS phrase,
           generate_subscripts(words, 1) AS start
    FROM texts
), repeated AS (
    SELECT row_no, start FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS places
    FROM (SELECT row_no, start + unnest([0, 1, 2]) AS place FROM repeated) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND 10 * n_symbols <= n_words
           AND 2 * n_dup_lines <= len(lines)
           AND 3 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
           AND 2 * len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) <= word_chars
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM texts LEFT JOIN covered USING (row_no)
