"""Reference SQL for tests, covering the parts of the ``queries`` results that plain DuckDB SQL can express.

The statements read views named after the tables and require a ``crc32`` function that accepts text.
"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DOCUMENT_SIZES = """
SELECT doc_id, strlen(coalesce(text, '')) + 16 AS size, crc32(coalesce(text, '')) AS text_crc32 FROM documents
"""

TEXT_MEASURES = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}), ' ')) AS token
    FROM (SELECT *, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out FROM documents)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, train_tokens, count(*) AS n_tokens, count(seen) AS n_known,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


def _build_shingles_sql(table: str, key: str) -> str:
    return rf"""
    SELECT DISTINCT {key}, unnest(list_transform(range(1, len(words) - 3), lambda i: words[i : i + 4])) AS shingle
    FROM (SELECT {key}, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM {table})"""


SHINGLE_CONTAINMENT = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM ({_build_shingles_sql("benchmark", "item_id")}))
SELECT doc_id, item_id, count(*) / size AS containment
FROM ({_build_shingles_sql("documents", "doc_id")}) JOIN items USING (shingle)
GROUP BY doc_id, item_id, size HAVING containment >= 0.8
"""
