"""Reference SQL (DuckDB dialect) for the post, feed, text and table jobs,
over tables registered as views under their names. Used by the tests.

The token rule is written without look-behind (which DuckDB's regular
expressions lack): the leading whitespace is matched and dropped instead.
"""

_WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_NAME = r"[\p{L}\p{N}_]+"


def _token_rows(sign: str, name: str) -> str:
    return f"""
posts1 AS (SELECT DISTINCT ON (id) id, text FROM posts),
tokens AS (
  SELECT id, unnest(regexp_extract_all(text, '(?:^|[{_WS}])\\{sign}({_NAME})', 1)) AS {name}
  FROM posts1
)"""


HASHTAGS = _token_rows("#", "hashtag")
MENTIONS = _token_rows("@", "name")

EXTRACT_HASHTAGS_SQL = f"WITH {HASHTAGS} SELECT DISTINCT id, hashtag FROM tokens"
HASHTAG_COUNTS_SQL = f"WITH {HASHTAGS} SELECT hashtag, count(*) AS uses FROM tokens GROUP BY 1"
TOP_HASHTAGS_SQL = f"""WITH {HASHTAGS}
SELECT hashtag, count(*) AS uses FROM tokens GROUP BY 1 ORDER BY uses DESC, hashtag LIMIT 10"""
HASHTAG_INDEX_SQL = f"""WITH {HASHTAGS}
SELECT hashtag, list_sort(list_distinct(list(id))) AS post_ids FROM tokens GROUP BY 1"""
EXTRACT_MENTIONS_SQL = f"WITH {MENTIONS} SELECT DISTINCT name FROM tokens"
MENTION_COUNTS_SQL = f"WITH {MENTIONS} SELECT name, count(*) AS mentions FROM tokens GROUP BY 1"
TOP_MENTIONS_SQL = f"""WITH {MENTIONS}
SELECT name, count(*) AS mentions FROM tokens GROUP BY 1 ORDER BY mentions DESC, name LIMIT 10"""

POSTS_BY_USER_SQL = "SELECT author, list_sort(list_distinct(list(id))) AS post_ids FROM posts GROUP BY author"
POST_COUNTS_SQL = "SELECT author, count(DISTINCT id) AS posts FROM posts GROUP BY author"
MOST_ACTIVE_USER_SQL = """SELECT author, count(DISTINCT id) AS posts FROM posts GROUP BY author
ORDER BY posts DESC, author LIMIT 1"""
USERS_IN_PLACE_SQL = f"""SELECT DISTINCT author FROM posts
WHERE lower(regexp_replace(place, '^[{_WS}]+|[{_WS}]+$', '', 'g')) = 'paris'"""

WORD_COUNT_SQL = """SELECT word, count(*) AS occurrences FROM (
  SELECT unnest(string_split(regexp_replace(line, ' +$', ''), ' ')) AS word
  FROM text_lines WHERE NOT regexp_full_match(line, ' +'))
GROUP BY word"""

STREAM_WORD_COUNT_SQL = """SELECT batch_time, word, count(*) AS occurrences FROM (
  SELECT date_trunc('second', arrived_at) AS batch_time,
         unnest(string_split(regexp_replace(line, ' +$', ''), ' ')) AS word
  FROM text_lines WHERE NOT regexp_full_match(line, ' +'))
GROUP BY ALL"""

# A valid post payload: one JSON object whose id is an integer.
_VALID_FEED = """
feed AS (
  SELECT seq, received_at, payload, TRY_CAST(payload AS JSON) AS j FROM post_feed
), valid AS (
  SELECT * FROM feed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
)"""

READ_JSON_POSTS_SQL = f"""WITH {_VALID_FEED}
SELECT CAST(j->>'$.id' AS BIGINT) AS id, j->>'$.user' AS author, j->>'$.text' AS text,
       j->>'$.place' AS place, j->>'$.country' AS country, j->>'$.lang' AS lang,
       TRY_CAST(j->>'$.created_at' AS TIMESTAMPTZ) AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY CAST(j->>'$.id' AS BIGINT) ORDER BY seq) AS rn FROM valid)
WHERE rn = 1"""

STREAM_POST_TEXT_SQL = """SELECT seq, received_at, j->>'$.text' AS text
FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM post_feed) WHERE json_type(j) = 'OBJECT'"""

STREAM_TOP_HASHTAGS_SQL = f"""WITH {_VALID_FEED},
posts1 AS (SELECT DISTINCT ON (CAST(j->>'$.id' AS BIGINT)) j->>'$.text' AS text FROM valid ORDER BY CAST(j->>'$.id' AS BIGINT), seq),
tokens AS (SELECT unnest(regexp_extract_all(text, '(?:^|[{_WS}])#({_NAME})', 1)) AS hashtag FROM posts1)
SELECT hashtag, count(*) AS uses FROM tokens GROUP BY 1 ORDER BY uses DESC, hashtag LIMIT 10"""

SCAN_TABLE_SQL = "SELECT * FROM phone_profiles"

COUNT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("sms_lines", "seen_ledger", "label_cells", "label_entities",
              "phone_profiles", "posts", "post_feed", "text_lines"))
