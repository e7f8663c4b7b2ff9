"""SQL building blocks (DuckDB dialect) shared by the statements that restate each run.

They decode with DuckDB's own JSON, regex and date functions, so a statement shares no
parsing code with the Spark job it restates. Tables are views named as in the folder.
"""

#: Raw messages with their text, whether it is one JSON object, and decoded raw fields.
RAW_DECODED_CTE = r"""
raw AS (SELECT "partition", "offset", "timestamp", value, decode(value) AS v FROM raw_records),
obj AS (SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj FROM raw),
dec AS (SELECT *,
  CASE WHEN is_obj AND json_type(v, '$.text') NOT IN ('ARRAY', 'OBJECT') THEN json_extract_string(v, '$.text') END AS text,
  CASE WHEN is_obj AND json_type(v, '$.created_at') NOT IN ('ARRAY', 'OBJECT') THEN json_extract_string(v, '$.created_at') END AS created_at,
  CASE WHEN is_obj AND json_type(v, '$.geo') = 'OBJECT' THEN {'type': json_extract_string(v, '$.geo.type'),
       'coordinates': TRY_CAST(json_extract(v, '$.geo.coordinates') AS DOUBLE[])} END AS geo,
  CASE WHEN is_obj AND json_type(v, '$.entities') = 'OBJECT' AND json_type(v, '$.entities.hashtags') = 'ARRAY'
       THEN list_transform(json_extract(v, '$.entities.hashtags[*]'), lambda h: json_extract_string(h, '$.text'))
  END AS hashtags,
  CASE WHEN is_obj AND json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS tweet_id,
  CASE WHEN is_obj AND json_type(v, '$.user.id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(v, '$.user.id') AS BIGINT) END AS user_id
  FROM obj),
shaped AS (SELECT *, regexp_extract(created_at,
  '^([A-Za-z]{3}) ([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})$',
  ['wd', 'mon', 'd', 'hms', 'off', 'y']) AS p FROM dec),
dated AS (SELECT *,
  list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(p.mon)) AS m,
  list_position(['sun','mon','tue','wed','thu','fri','sat'], lower(p.wd)) AS wdn FROM shaped),
created AS (SELECT *,
  CASE WHEN created_at IS NOT NULL AND p.y <> '' AND m IS NOT NULL
        AND dayofweek(try_strptime(p.y || '-' || CAST(m AS VARCHAR) || '-' || p.d, '%Y-%m-%d')) + 1 = wdn
       THEN try_strptime(p.y || '-' || CAST(m AS VARCHAR) || '-' || p.d || ' ' || p.hms || ' ' || p.off, '%Y-%m-%d %H:%M:%S %z')
  END AS created FROM dated)
"""

QUARANTINE_CTE = RAW_DECODED_CTE + r""",
reasons AS (SELECT *, CASE
  WHEN value IS NULL THEN 'null_value'
  WHEN NOT is_obj THEN 'malformed'
  WHEN (json_exists(v, '$.delete') OR json_exists(v, '$.limit')) AND NOT json_exists(v, '$.text') THEN 'notice'
  WHEN text IS NULL THEN 'no_text'
  WHEN created IS NULL THEN 'bad_created_at' END AS reason FROM created)
"""

#: Processed messages decoded with the processed schema: fields of the wrong JSON type are null.
PROCESSED_DECODED_CTE = r"""
pr AS (SELECT "partition", "offset", decode("key") AS k, decode(value) AS v FROM processed_records),
pobj AS (SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj FROM pr),
pdec AS (SELECT *,
  CASE WHEN is_obj AND json_type(v, '$.text') NOT IN ('NULL', 'ARRAY', 'OBJECT') THEN json_extract_string(v, '$.text') END AS text,
  CASE WHEN is_obj AND json_type(v, '$.timestamp') = 'VARCHAR'
       THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) END AS ts,
  CASE WHEN is_obj THEN coalesce(json_type(v, '$.geo') = 'OBJECT', false) ELSE false END AS has_geo,
  CASE WHEN is_obj AND json_type(v, '$.geo') = 'OBJECT' THEN {'type': json_extract_string(v, '$.geo.type'),
       'coordinates': TRY_CAST(json_extract(v, '$.geo.coordinates') AS DOUBLE[])} END AS geo,
  CASE WHEN is_obj AND json_type(v, '$.hashtags') = 'ARRAY'
       THEN TRY_CAST(json_extract(v, '$.hashtags') AS VARCHAR[]) END AS hashtags,
  CASE WHEN is_obj AND json_type(v, '$.sentimentScore') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(v, '$.sentimentScore') AS INTEGER) END AS sentimentScore
  FROM pobj)
"""

_WS = "chr(32) || chr(9) || chr(13) || chr(10)"

LEMMA_PAIRS_CTE = f"""
lp0 AS (SELECT line_no, value, strpos(value, '->') AS a FROM lemma_lines),
lp1 AS (SELECT line_no, value, a,
          CASE WHEN a > 0 THEN lower(trim(substr(value, 1, a - 1), {_WS})) END AS lemma,
          CASE WHEN a > 0 THEN list_filter(list_transform(string_split(substr(value, a + 2), chr(9)),
                                 lambda x: lower(trim(x, {_WS}))), lambda x: x <> '') END AS forms
        FROM lp0),
lemma_pairs AS (SELECT unnest(forms) AS form, lemma FROM lp1 WHERE a > 0 AND lemma <> '' AND len(forms) > 0),
lemmas AS (SELECT form, min(lemma) AS lemma FROM lemma_pairs GROUP BY form)
"""

LEXICON_PAIRS_CTE = f"""
xp0 AS (SELECT line_no, value, string_split(value, ',') AS f FROM lexicon_lines),
xp1 AS (SELECT line_no, value, len(f) AS n,
          regexp_replace(lower(trim(f[1], {_WS})), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS term,
          lower(trim(f[2], {_WS})) AS class FROM xp0),
lexicon_pairs AS (SELECT term, class FROM xp1 WHERE n = 2 AND term <> '' AND class <> ''
                  AND class IN ('positive', 'negative', 'increment', 'decrement', 'revert')),
lexicon AS (SELECT term, min(class) AS class FROM lexicon_pairs GROUP BY term)
"""

#: Raw tweets through the text chain: sentences, tokens, lemmas, lexicon hits and score.
TEXT_CHAIN_CTE = RAW_DECODED_CTE + "," + LEMMA_PAIRS_CTE + "," + LEXICON_PAIRS_CTE + f""",
sent AS (SELECT "partition", "offset", text,
           list_filter(list_transform(regexp_split_to_array(text, '[.!?]+(?:[ \\t\\r\\n]+|\\z)|[\\r\\n]+'),
                                      lambda s: trim(s, {_WS})), lambda s: s <> '') AS sentences
         FROM dec),
tok AS (SELECT *, flatten(list_transform(sentences, lambda s: regexp_extract_all(s,
           'https?://[^ \\t\\r\\n]*[^ \\t\\r\\n.!?]|[#@]?[\\p{{L}}\\p{{M}}\\p{{N}}_]+(?:[''\\x{{2019}}-][\\p{{L}}\\p{{M}}\\p{{N}}_]+)*'
         ))) AS tokens FROM sent),
pos AS (SELECT "partition", "offset", unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i FROM tok),
lem AS (SELECT p."partition", p."offset", p.i, coalesce(l.lemma, lower(p.token)) AS w
        FROM pos p LEFT JOIN lemmas l ON l.form = lower(p.token)),
lemma_lists AS (SELECT "partition", "offset", list(w ORDER BY i) AS ws FROM lem GROUP BY ALL),
lemmatized AS (SELECT t."partition", t."offset", t.tokens,
                 CASE WHEN t.tokens IS NULL THEN NULL WHEN len(t.tokens) = 0 THEN []::VARCHAR[]
                      ELSE l.ws END AS lemmas
               FROM tok t LEFT JOIN lemma_lists l USING ("partition", "offset")),
gram AS (SELECT "partition", "offset", w FROM lem
         UNION ALL
         SELECT "partition", "offset", w || ' ' || lead(w) OVER (PARTITION BY "partition", "offset" ORDER BY i)
         FROM lem),
hits AS (SELECT g."partition", g."offset", x.term, x.class FROM gram g JOIN lexicon x ON x.term = g.w),
counts AS (SELECT "partition", "offset",
             (count_if(class = 'positive') - count_if(class = 'negative'))
             * pow(2, count_if(class = 'increment') - count_if(class = 'decrement'))
             * pow(-1, count_if(class = 'revert')) AS s
           FROM hits GROUP BY ALL),
scored AS (SELECT t."partition", t."offset", t.text,
             CASE WHEN len(t.tokens) > 0 THEN coalesce(c.s, 0) + 0.0 END AS score
           FROM tok t LEFT JOIN counts c USING ("partition", "offset"))
"""

#: Sentences and tokens of any text, for a relation ``texts(id, text)`` defined by the caller.
TEXT_TOKENS_CTE = f"""
tsent AS (SELECT id, list_filter(list_transform(
            regexp_split_to_array(text, '[.!?]+(?:[ \\t\\r\\n]+|\\z)|[\\r\\n]+'),
            lambda s: trim(s, {_WS})), lambda s: s <> '') AS sentences FROM texts),
ttok AS (SELECT id, flatten(list_transform(sentences, lambda s: regexp_extract_all(s,
           'https?://[^ \\t\\r\\n]*[^ \\t\\r\\n.!?]|[#@]?[\\p{{L}}\\p{{M}}\\p{{N}}_]+(?:[''\\x{{2019}}-][\\p{{L}}\\p{{M}}\\p{{N}}_]+)*'
         ))) AS tokens FROM tsent),
tlem AS (SELECT t.id, coalesce(l.lemma, lower(t.token)) AS w
         FROM (SELECT id, unnest(tokens) AS token FROM ttok) t LEFT JOIN lemmas l ON l.form = lower(t.token))
"""
