"""DuckDB reference queries for the corpus jobs that can be expressed concisely in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(normalized) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                               'abcdefghijklmnopqrstuvwxyz') AS normalized
      FROM documents)
WINDOW equal AS (PARTITION BY normalized)
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a, usable b
    WHERE one <> other AND list_cosine_similarity(a.vector, b.vector) >= 0.9),
reached(vec_id, one) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, other FROM reached JOIN links USING (one))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.one = vec_id) AS n_links,
       min(one) AS component_id, vec_id = min(one) AS kept
FROM reached GROUP BY vec_id
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT *, count(*) OVER ahead = 13 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

_LOWERED = """translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                        'abcdefghijklmnopqrstuvwxyz')"""
_TERMS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_LEAKS = f"""
WITH windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, least(len(words), 10) AS size,
           unnest(list_transform(range(greatest(len(words) - 9, 1)),
                                 lambda skip: words[skip + 1 : skip + 10])) AS passage
    FROM (SELECT item_id, {_TERMS} AS words FROM benchmark) WHERE len(words) > 0),
split AS MATERIALIZED (SELECT doc_id, {_TERMS} AS words FROM documents),
ahead AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                           ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS hit
    FROM (SELECT doc_id, place, size, words[:size] AS passage
          FROM ahead, (SELECT DISTINCT size FROM windows))
    JOIN windows USING (size, passage))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS MATERIALIZED (
    SELECT lang, row_number() OVER () AS piece, regexp_extract_all(part, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')) AS part
          FROM documents)),
ahead AS (
    SELECT lang, word, ' ' || lead(word, 1) OVER onward AS second,
           ' ' || lead(word, 2) OVER onward AS third, ' ' || lead(word, 3) OVER onward AS fourth
    FROM (SELECT lang, piece, generate_subscripts(words, 1) AS place, unnest(words) AS word
          FROM pieces)
    WINDOW onward AS (PARTITION BY piece ORDER BY place)),
frequent AS MATERIALIZED (
    SELECT lang, phrase, split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([word, word || second, word || second || third,
                               word || second || third || fourth]) AS phrase
          FROM ahead)
    WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING f >= 30),
inside AS MATERIALIZED (
    SELECT lang, array_to_string(words[skip + 1 : skip + size], ' ') AS phrase, max(f) AS around
    FROM frequent, range(3) skips(skip), range(2, 4) sizes(size)
    WHERE size < len(words) AND skip + size <= len(words) GROUP BY 1, 2),
cuts AS MATERIALIZED (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head,
           array_to_string(words[k + 1:], ' ') AS rest
    FROM frequent LEFT JOIN inside USING (lang, phrase), range(1, 4) places(k)
    WHERE k < len(words) AND 100 * coalesce(around, 0) < 80 * f),
headed AS MATERIALIZED (
    FROM cuts JOIN (SELECT lang, phrase AS head, f AS l FROM frequent) USING (lang, head)),
scored AS (
    SELECT lang, phrase, a, l, r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM headed JOIN (SELECT lang, phrase AS rest, f AS r FROM frequent) USING (lang, rest)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL SELECT filter_order || letter FROM orders, unnest(split('ABCDE', '')) letters(letter)
              WHERE NOT contains(filter_order, letter)),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
           split(filter_order, '')[:step - 1] AS earlier
    FROM orders, range(1, 6) numbers(step) WHERE length(filter_order) = 5),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS MATERIALIZED (
    SELECT part,
           [if(len(words) < 50, 'A', '-'),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', '-'),
            if(100 * len(regexp_extract_all(content, '[A-Z]')) > 5 * length(content), 'C', '-'),
            if(regexp_matches(content, '[#$%&*|]'), 'D', '-'),
            if(min(doc_id) OVER (PARTITION BY content) < doc_id, 'E', '-')] AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts),
fates AS (
    SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS is_gone
    FROM judged, steps)
SELECT part, filter_order, step,
       count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
       count(*) FILTER (fails AND NOT is_gone) AS removed,
       count(*) FILTER (fails AND is_gone) AS redundant,
       count(*) FILTER (replace(array_to_string(failed, ''), '-', '') = letter) AS unique_fails,
       count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
       count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS filter
FROM fates GROUP BY part, filter_order, step, letter
"""
