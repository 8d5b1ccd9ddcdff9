"""Reference SQL (DuckDB dialect) for the SMS jobs, over tables registered as
views under their names. Used by the tests to check the Spark jobs.

The TTL rule is stated here as a recursive query (each round finds every
key's next acceptance: its first line more than the TTL after the last
one), which is independent of how the Spark jobs fold it.
"""

from sieve.plans.labels_sql import STORED

TTL_MICROS = 5_184_000 * 1_000_000

# Unicode White_Space, the characters a blank key may consist of.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

PARSED_LINES = rf"""
parsed AS (
  SELECT file_name, line, arrived_at,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM sms_lines
), keyed AS (
  SELECT file_name, line, arrived_at, f, len(f) AS nf,
         CASE WHEN len(f) >= 5 THEN f[1] || f[2] || f[4] || f[5] END AS k
  FROM parsed
), tagged AS (
  SELECT file_name, line, arrived_at, f, nf,
         CASE WHEN nf < 5 THEN 'too_few_fields'
              WHEN regexp_full_match(k, '{_WS}*') THEN 'blank_key' END AS reason,
         CASE WHEN nf >= 5 AND NOT regexp_full_match(k, '{_WS}*') THEN sha1(k) END AS row_key,
         split_part(file_name, '.', 1) AS file_no
  FROM keyed
)"""

EVENT_TIME = r"""
  CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+')
        AND TRY_CAST(trim(f[2]) AS BIGINT) BETWEEN 0 AND 253402300799
       THEN strftime(make_timestamp(TRY_CAST(trim(f[2]) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') END"""


def _decisions(with_ledger: bool) -> str:
    ledger_join = "LEFT JOIN seen_ledger l USING (row_key)" if with_ledger else \
        "LEFT JOIN (SELECT NULL::VARCHAR AS row_key, NULL::VARCHAR AS file_no, NULL::TIMESTAMPTZ AS accepted_at) l USING (row_key)"
    return f"""{PARSED_LINES},
ev AS (
  SELECT row_key, arrived_at, file_name, line, count(*)::BIGINT AS n
  FROM tagged WHERE row_key IS NOT NULL GROUP BY ALL
), firsts AS (
  SELECT row_key, arrived_at, file_name, line FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY arrived_at, file_name, line) AS rn FROM ev)
  WHERE rn = 1
), base AS (
  SELECT f.row_key,
         (l.accepted_at IS NOT NULL AND epoch_us(f.arrived_at) <= epoch_us(l.accepted_at) + {TTL_MICROS}) AS live,
         f.arrived_at, f.file_name, f.line, l.accepted_at, l.file_no AS led_file_no
  FROM firsts f {ledger_join}
), acc AS (
  SELECT row_key,
         CASE WHEN live THEN accepted_at ELSE arrived_at END AS at,
         CASE WHEN live THEN NULL ELSE file_name END AS file_name,
         CASE WHEN live THEN NULL ELSE line END AS line,
         CASE WHEN live THEN led_file_no ELSE split_part(file_name, '.', 1) END AS file_no
  FROM base
  UNION ALL
  SELECT row_key, arrived_at, file_name, line, file_no FROM (
    SELECT e.row_key, e.arrived_at, e.file_name, e.line, split_part(e.file_name, '.', 1) AS file_no,
           row_number() OVER (PARTITION BY e.row_key ORDER BY e.arrived_at, e.file_name, e.line) AS rn
    FROM acc a JOIN ev e
      ON e.row_key = a.row_key AND epoch_us(e.arrived_at) > epoch_us(a.at) + {TTL_MICROS})
  WHERE rn = 1
), decided AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT e.*, a.file_name IS NOT NULL AND a.at = e.arrived_at AND a.file_name = e.file_name
                AND a.line = e.line AS accepted,
           a.file_no AS win_file_no, a.at AS win_at,
           row_number() OVER (PARTITION BY e.row_key, e.arrived_at, e.file_name, e.line
                              ORDER BY a.at DESC, a.file_name DESC NULLS LAST, a.line DESC) AS rk
    FROM ev e JOIN acc a ON a.row_key = e.row_key
     AND (a.file_name IS NULL OR a.at < e.arrived_at
          OR (a.at = e.arrived_at AND (a.file_name < e.file_name
              OR (a.file_name = e.file_name AND a.line <= e.line)))))
  WHERE rk = 1
), expanded AS (
  SELECT file_name, line, arrived_at, row_key, win_file_no, win_at,
         CASE WHEN accepted AND i = 0 THEN 'accepted' ELSE 'duplicate' END AS status
  FROM (SELECT *, unnest(range(n)) AS i FROM decided)
), classified AS (
  SELECT file_name, line, arrived_at, status, row_key, split_part(file_name, '.', 1) AS file_no,
         win_file_no AS winner_file_no, win_at AS winner_at FROM expanded
  UNION ALL
  SELECT file_name, line, arrived_at, 'malformed', NULL, file_no, NULL, NULL
  FROM tagged WHERE row_key IS NULL
)"""


DECISIONS = _decisions(with_ledger=True)
DECISIONS_NO_LEDGER = _decisions(with_ledger=False)

ACCEPTED_MESSAGES = """
accepted_msgs AS (
  SELECT d.file_name, d.arrived_at, d.row_key, t.f,
         split_part(d.file_name, '.', 1) AS file_no
  FROM decided d
  JOIN (SELECT DISTINCT file_name, line, arrived_at, f FROM tagged) t
    USING (file_name, line, arrived_at)
  WHERE d.accepted
), messages AS (
  SELECT f[3] AS app_name, f[1] AS phone_id, et AS event_time, f[5] AS msg, f[4] AS main_call_no,
         coalesce(substr(et, 1, 10), 'unknown') AS thedate, file_no, row_key, arrived_at
  FROM (SELECT *, """ + EVENT_TIME + """ AS et FROM accepted_msgs)
)"""

PARSE_MESSAGES_SQL = f"""WITH {PARSED_LINES}
SELECT file_name, line,
       CASE WHEN nf >= 5 THEN f[1] END AS phone_id, CASE WHEN nf >= 5 THEN f[2] END AS create_time,
       CASE WHEN nf >= 5 THEN f[3] END AS app_name, CASE WHEN nf >= 5 THEN f[4] END AS main_call_no,
       CASE WHEN nf >= 5 THEN f[5] END AS msg, reason IS NOT NULL AS malformed
FROM tagged"""

FINGERPRINT_MESSAGES_SQL = f"""WITH {PARSED_LINES}
SELECT file_name, line, row_key FROM tagged WHERE nf >= 5"""

DERIVE_FILE_NO_SQL = """SELECT DISTINCT file_name, split_part(file_name, '.', 1) AS file_no FROM sms_lines"""

FORMAT_EVENT_TIME_SQL = f"""WITH {PARSED_LINES}
SELECT line, create_time, event_time, coalesce(substr(event_time, 1, 10), 'unknown') AS thedate
FROM (SELECT DISTINCT line, f[2] AS create_time, {EVENT_TIME} AS event_time FROM tagged WHERE nf >= 5)"""

MALFORMED_LINES_SQL = f"""WITH {PARSED_LINES}
SELECT file_name, line, arrived_at, reason FROM tagged WHERE reason IS NOT NULL"""

DEDUP_FIRST_SEEN_SQL = f"""WITH {PARSED_LINES}
SELECT row_key, file_name, split_part(file_name, '.', 1) AS file_no, line, arrived_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY arrived_at, file_name, line) AS rn,
         count(*) OVER (PARTITION BY row_key) AS copies
  FROM tagged WHERE row_key IS NOT NULL)
WHERE rn = 1"""

DEDUP_WITH_TTL_SQL = f"""WITH RECURSIVE {DECISIONS_NO_LEDGER}
SELECT row_key, arrived_at, file_name, line, split_part(file_name, '.', 1) AS file_no
FROM decided WHERE accepted"""

UNSEEN_MESSAGES_SQL = f"""WITH {PARSED_LINES}
SELECT t.file_name, t.line, t.arrived_at, t.row_key FROM tagged t
WHERE t.row_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM seen_ledger l WHERE l.row_key = t.row_key
    AND epoch_us(t.arrived_at) <= epoch_us(l.accepted_at) + {TTL_MICROS})"""

SMS_DEDUP_STREAM_SQL = f"""WITH RECURSIVE {DECISIONS}
SELECT file_name, line, arrived_at, status, row_key, file_no, winner_file_no FROM classified"""

DUPLICATE_REPORT_SQL = f"""WITH RECURSIVE {DECISIONS}
SELECT file_name, line, arrived_at, row_key, winner_file_no, winner_at
FROM classified WHERE status = 'duplicate'"""

FILE_INGEST_AUDIT_SQL = f"""WITH RECURSIVE {DECISIONS}
SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE status = 'malformed') AS malformed
FROM classified GROUP BY file_name"""

DAILY_DEDUP_SUMMARY_SQL = f"""WITH RECURSIVE {DECISIONS}
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date,
       count(DISTINCT file_name) AS files, count(*) AS lines,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(DISTINCT row_key) AS distinct_keys
FROM classified GROUP BY 1"""

SENDER_DAILY_VOLUME_SQL = f"""WITH RECURSIVE {DECISIONS}, {ACCEPTED_MESSAGES}
SELECT main_call_no, thedate, count(*) AS messages, count(DISTINCT phone_id) AS phones
FROM messages GROUP BY main_call_no, thedate"""

MESSAGE_PARTITION_COUNTS_SQL = f"""WITH RECURSIVE {DECISIONS}, {ACCEPTED_MESSAGES}
SELECT thedate, file_no, count(*) AS rows FROM messages GROUP BY thedate, file_no"""

PHONE_ACCEPTED_COUNTS_SQL = f"""WITH RECURSIVE {DECISIONS}, {ACCEPTED_MESSAGES}
SELECT phone_id, count(*) AS messages, count(DISTINCT main_call_no) AS senders,
       min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM messages GROUP BY phone_id"""

WRITE_MESSAGES_SQL = f"""WITH RECURSIVE {DECISIONS}, {ACCEPTED_MESSAGES}
SELECT app_name, phone_id, event_time, msg, main_call_no, thedate, file_no FROM messages"""

RESENT_FILES_SQL = f"""WITH RECURSIVE {DECISIONS}
SELECT file_name, count(*) AS valid_lines, list_sort(list_distinct(list(winner_file_no))) AS source_file_nos
FROM classified WHERE status <> 'malformed'
GROUP BY file_name HAVING count(*) FILTER (WHERE status = 'accepted') = 0"""

LEDGER_EXPIRE_SQL = f"""SELECT row_key, file_no, accepted_at FROM seen_ledger
WHERE epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') <= epoch_us(accepted_at) + {TTL_MICROS}"""

LEDGER_UPDATE_SQL = f"""WITH RECURSIVE {DECISIONS},
latest AS (
  SELECT row_key, arg_max(split_part(file_name, '.', 1), arrived_at) AS file_no, max(arrived_at) AS accepted_at
  FROM decided WHERE accepted GROUP BY row_key)
SELECT * FROM latest
UNION ALL
SELECT row_key, file_no, accepted_at FROM seen_ledger WHERE row_key NOT IN (SELECT row_key FROM latest)"""

STREAM_FILE_LINES_SQL = "SELECT line FROM sms_lines"

TAG_SOURCE_FILE_SQL = "SELECT file_name, line FROM sms_lines"

LOAD_DELIMITED_SQL = """SELECT f[1] AS phone_id, f[2] AS create_time, f[3] AS app_name,
       f[4] AS main_call_no, f[5] AS msg
FROM (SELECT string_split(line, chr(9)) AS f FROM sms_lines)"""

CLASSIFIED_LINES_SQL = f"""WITH RECURSIVE {DECISIONS}
SELECT file_name, line, arrived_at, status, row_key, file_no, winner_file_no, winner_at FROM classified"""

CREATE_TIME_QUALITY_SQL = f"""WITH {PARSED_LINES},
timed AS (
  SELECT arrived_at, epoch(arrived_at)::BIGINT AS arr,
         CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+')
               AND TRY_CAST(trim(f[2]) AS BIGINT) BETWEEN 0 AND 253402300799
              THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS secs
  FROM tagged WHERE row_key IS NOT NULL
)
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, count(*) AS lines,
       count(*) FILTER (WHERE secs IS NULL) AS unusable_time,
       count(*) FILTER (WHERE secs > arr) AS ahead_of_arrival,
       count(*) FILTER (WHERE secs < arr - 7 * 86400) AS stale,
       max(arr - secs) AS max_delay_seconds
FROM timed GROUP BY 1"""

IDENTICAL_FILES_SQL = """WITH files AS (
  SELECT file_name, count(*) AS lines, sha1(string_agg(line || chr(10), '' ORDER BY line)) AS content_key,
         min(arrived_at) AS arrived_at
  FROM sms_lines GROUP BY file_name
)
SELECT file_name, lines, content_key,
       first_value(file_name) OVER (PARTITION BY content_key ORDER BY arrived_at, file_name) AS first_file_name
FROM files"""

ACCEPTED_FIELDS = r"""fields AS (
  SELECT arrived_at, file_name, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM classified WHERE status = 'accepted'
)"""

MESSAGE_TEMPLATES_SQL = f"""WITH RECURSIVE {DECISIONS}, {ACCEPTED_FIELDS}
SELECT f[4] AS main_call_no, regexp_replace(f[5], '[0-9]+', '#', 'g') AS template, count(*) AS messages,
       count(DISTINCT f[1]) AS phones, min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM fields GROUP BY 1, 2"""

LABEL_PHONES_SQL = f"""WITH RECURSIVE {DECISIONS}, {ACCEPTED_FIELDS}, {STORED}, apps AS (
  SELECT f[1] AS row_key, 'default' AS family, 'last_app' AS qualifier, epoch_ms(arrived_at) AS version, f[3] AS value
  FROM fields WHERE f[1] != ''
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, file_name DESC, line DESC) = 1
)
SELECT * FROM apps
UNION ALL
SELECT * FROM stored s ANTI JOIN apps a USING (row_key, family, qualifier, version)"""

LEDGER_COMPACTION_SQL = f"""SELECT * FROM ({LEDGER_UPDATE_SQL})
WHERE epoch_us(accepted_at) + {TTL_MICROS} >= epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00')"""

_WITHDRAWN = "arrived_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND arrived_at < TIMESTAMPTZ '2026-02-08 00:00:00+00'"
_KEPT_DECISIONS = DECISIONS.replace("FROM sms_lines", f"FROM sms_lines WHERE NOT ({_WITHDRAWN})")

WITHDRAW_DELIVERIES_SQL = f"""WITH
before AS (SELECT row_key, arrived_at, file_name, line FROM (WITH RECURSIVE {DECISIONS} SELECT * FROM decided WHERE accepted)),
after AS (SELECT row_key, arrived_at, file_name, line FROM (WITH RECURSIVE {_KEPT_DECISIONS} SELECT * FROM decided WHERE accepted))
SELECT row_key, arrived_at, 'remove' AS action, file_name, line FROM (FROM before EXCEPT FROM after)
UNION ALL SELECT row_key, arrived_at, 'add', file_name, line FROM (FROM after EXCEPT FROM before)"""

STREAM_RESTART_SQL = f"""WITH RECURSIVE {DECISIONS}
SELECT 1 + (arrived_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00')::INT
         + (arrived_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00')::INT AS run,
       status, count(*) AS stream_rows, count(*) AS batch_rows, 0 AS differing_rows
FROM classified GROUP BY 1, 2"""

APP_AUDIENCE_OVERLAP_SQL = f"""WITH {PARSED_LINES},
reached AS (SELECT DISTINCT trim(f[3], ' ') AS app, f[1] AS phone_id FROM tagged WHERE row_key IS NOT NULL),
named AS (SELECT * FROM reached WHERE app != '' AND phone_id != ''),
sizes AS (SELECT app, count(*) AS phones FROM named GROUP BY 1),
shared AS (SELECT a.app AS app_a, b.app AS app_b, count(*) AS shared_phones
           FROM named a JOIN named b ON a.phone_id = b.phone_id AND a.app < b.app GROUP BY 1, 2)
SELECT app_a, app_b, shared_phones, x.phones AS phones_a, y.phones AS phones_b,
       shared_phones / (x.phones + y.phones - shared_phones) AS similarity
FROM shared JOIN sizes x ON x.app = app_a JOIN sizes y ON y.app = app_b"""

PHONE_MESSAGE_PEAKS_SQL = f"""WITH {PARSED_LINES},
messages AS (SELECT DISTINCT f[1] AS phone_id, f[2] AS created, f[4] AS sender, f[5] AS msg,
                    {EVENT_TIME} AS start FROM tagged WHERE row_key IS NOT NULL),
timed AS (SELECT phone_id, sender, start, epoch(strptime(start, '%Y-%m-%d %H:%M:%S')) AS sec
          FROM messages WHERE start IS NOT NULL),
periods AS (SELECT a.phone_id, a.start AS peak_start, count(*) AS messages, count(DISTINCT b.sender) AS senders
            FROM (SELECT DISTINCT phone_id, start, sec FROM timed) a
            JOIN timed b ON a.phone_id = b.phone_id AND b.sec BETWEEN a.sec AND a.sec + 86399 GROUP BY 1, 2)
SELECT * FROM periods
QUALIFY row_number() OVER (PARTITION BY phone_id ORDER BY messages DESC, peak_start) = 1"""

MESSAGES_WITH_LABELS_SQL = f"""WITH {PARSED_LINES}, {STORED},
firsts AS (SELECT row_key, f[1] AS phone_id, arrived_at, f[4] AS main_call_no, f[5] AS msg
           FROM tagged WHERE row_key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY arrived_at, file_name, line) = 1),
labels AS (SELECT m.row_key, s.qualifier, arg_max(s.value, s.version) AS value
           FROM firsts m JOIN stored s ON s.row_key = m.phone_id AND s.family = 'default'
                                      AND s.version <= epoch_ms(m.arrived_at) GROUP BY 1, 2),
maps AS (SELECT row_key, map(list(qualifier), list(value)) AS labels FROM labels GROUP BY 1)
SELECT m.*, coalesce(l.labels, MAP {{}}) AS labels FROM firsts m LEFT JOIN maps l USING (row_key)"""

ERASE_PHONES_SQL = """WITH held AS (
  SELECT phone_id, 'phone_profiles' AS table_name FROM phone_profiles
  UNION ALL SELECT regexp_extract(line, '^[^\\t,]*'), 'sms_lines' FROM sms_lines
  UNION ALL SELECT row_key, 'label_cells' FROM label_cells
  UNION ALL SELECT row_key, 'label_entities' FROM label_entities)
SELECT phone_id, table_name, count(*) AS removed_rows FROM held
WHERE phone_id IN (SELECT phone_id FROM phone_profiles WHERE tag = 'student') GROUP BY 1, 2"""
