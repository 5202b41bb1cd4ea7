-- Each document's measurements, its failure bits, and the verdict of policy v2.
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeats, range(3) AS steps(step) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           length(regexp_replace(body, '[^\p{L}\p{M}]+', '', 'g')) AS n_letters,
           length(regexp_replace(body, '\P{Lu}+', '', 'g')) AS n_capitals,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words
    FROM parts LEFT JOIN covered USING (doc_id)),
judged AS (
    SELECT *, n_words < 50 AS too_short,
           2 * n_repeat_words > n_words AS repeated_phrases,
           4 * n_symbols > n_words AS symbol_flood,
           word_chars < 2 * n_words OR word_chars > 15 * n_words AS odd_word_length,
           10 * n_capitals > 6 * n_letters AS mostly_capitals,
           10 * n_letters < 6 * word_chars AS few_letters,
           10 * n_symbols > n_words AS many_symbols,
           10 * n_dup_lines > 3 * n_lines AS repeated_lines
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       too_short OR repeated_phrases AS base_failed,
       NOT (base_failed OR symbol_flood OR odd_word_length OR mostly_capitals)
           AND few_letters::INT + many_symbols::INT + repeated_lines::INT <= 1 AS kept,
       too_short::BIGINT + 2 * repeated_phrases::INT + 4 * symbol_flood::INT
           + 8 * odd_word_length::INT + 16 * mostly_capitals::INT + 32 * few_letters::INT
           + 64 * many_symbols::INT + 128 * repeated_lines::INT AS failures,
       'v2' AS policy
FROM judged
