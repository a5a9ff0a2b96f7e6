"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant reads the input tables as views named after them and gives
the same columns as the job of the same name; tests compare the two.  The
shared fragments below decode the topics exactly as the wire-format rules
say, so each statement stays readable.
"""

# Log-keyed records, copies removed, split at the first two commas, with the rule each fails.
_LOG_PARSED = """
WITH r AS (SELECT DISTINCT * FROM log_records),
p AS (
  SELECT topic, "partition", "offset", "timestamp" AS record_ts, decode(key) AS k, decode(value) AS v,
         split_part(decode(value), ',', 1) AS c, split_part(decode(value), ',', 2) AS t
  FROM r),
q AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END AS ms,
         length(v) - length(replace(v, ',', '')) AS n_commas
  FROM p),
tagged AS (
  SELECT *, CASE WHEN k IS NULL THEN 'null_key' WHEN v IS NULL THEN 'null_value'
                 WHEN n_commas < 2 THEN 'missing_field' WHEN ms IS NULL THEN 'bad_time' END AS reason
  FROM q),
ev AS (
  SELECT k AS log_id, c AS case_id, substr(v, length(c) + length(t) + 3) AS activity,
         epoch_ms(ms) AS ts, "offset" AS seq, "partition", record_ts
  FROM tagged WHERE reason IS NULL)
"""

# Case-keyed records, copies removed, split at the first comma.
_CASE_PARSED = """
WITH r AS (SELECT DISTINCT * FROM case_records),
p AS (
  SELECT topic, "partition", "offset", "timestamp" AS record_ts, decode(key) AS k, decode(value) AS v,
         split_part(decode(value), ',', 1) AS t
  FROM r),
q AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END AS ms,
         length(v) - length(replace(v, ',', '')) AS n_commas
  FROM p),
tagged AS (
  SELECT *, CASE WHEN k IS NULL THEN 'null_key' WHEN v IS NULL THEN 'null_value'
                 WHEN n_commas < 1 THEN 'missing_field' WHEN ms IS NULL THEN 'bad_time' END AS reason
  FROM q),
ev AS (
  SELECT k AS case_id, substr(v, length(t) + 2) AS activity, epoch_ms(ms) AS ts, "offset" AS seq,
         "partition", record_ts, strftime(epoch_ms(ms), '%Y-%m-%d') AS log_day
  FROM tagged WHERE reason IS NULL)
"""

DECODED_LOG_EVENTS = _LOG_PARSED + "SELECT log_id, case_id, activity, ts, seq, \"partition\" FROM ev"

DECODED_CASE_EVENTS = _CASE_PARSED + "SELECT case_id, activity, ts, seq, \"partition\" FROM ev"

REJECTED_RECORDS = (
    "SELECT * FROM (" + _LOG_PARSED + """
    SELECT topic, "partition", "offset", reason, k AS key, v AS value FROM tagged WHERE reason IS NOT NULL)
    UNION ALL SELECT * FROM (""" + _CASE_PARSED + """
    SELECT topic, "partition", "offset", reason, k AS key, v AS value FROM tagged WHERE reason IS NOT NULL)""")

XES_EVENTS = _LOG_PARSED + """
SELECT log_id, case_id, seq, activity AS concept_name, 'complete' AS lifecycle_transition,
       ts AS time_timestamp, activity AS event_class FROM ev"""

LOG_EVENTS_AS_CASE_RECORDS = _LOG_PARSED + """
SELECT case_id AS key, CAST(epoch_ms(ts) AS VARCHAR) || ',' || activity AS value, "partition", seq FROM ev"""

CASE_EVENTS_AS_LOG_RECORDS = _CASE_PARSED + """
SELECT log_day AS key, case_id || ',' || CAST(epoch_ms(ts) AS VARCHAR) || ',' || activity AS value,
       "partition", seq FROM ev"""

KEYED_LINE_RECORDS = """
WITH c AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM keyed_lines)
SELECT file_name, line_no, split_part(text, ':', 1) AS key, substr(text, strpos(text, ':') + 1) AS value
FROM c WHERE length(text) > 0 AND strpos(text, ':') > 0"""

VARIANT_SCAN = """
WITH t AS (
  SELECT file_name, line_no,
         regexp_split_to_array(regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g'), '[ \\t]+') AS tok,
         regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS trimmed
  FROM variant_lines)
SELECT file_name AS log_id, line_no, tok[2] AS variant,
       coalesce(try_cast(nullif(regexp_extract(tok[1], '^([0-9]+)', 1), '') AS BIGINT), 0) AS n_cases,
       tok[3:] AS activities
FROM t WHERE length(trimmed) > 0 AND len(tok) >= 3"""

TRACES = _LOG_PARSED + """
SELECT log_id, case_id, count(*) AS n_events, list(activity ORDER BY seq) AS activities,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ev GROUP BY log_id, case_id"""

TRACES_BY_TIME = _LOG_PARSED + """
SELECT log_id, case_id, count(*) AS n_events, list(activity ORDER BY ts, seq) AS activities
FROM ev GROUP BY log_id, case_id"""

LOG_HEADERS = _LOG_PARSED + """
SELECT log_id, 'standard' AS lifecycle_model, ['time', 'lifecycle', 'concept'] AS extensions,
       'concept:name' AS classifier, count(DISTINCT case_id) AS n_traces, count(*) AS n_events
FROM ev GROUP BY log_id"""

TRACE_VARIANTS = _LOG_PARSED + """,
t AS (SELECT log_id, case_id, list(activity ORDER BY seq) AS activities FROM ev GROUP BY log_id, case_id),
v AS (SELECT log_id, activities, count(*) AS n_cases FROM t GROUP BY log_id, activities)
SELECT log_id, activities, n_cases, n_cases * len(activities) AS n_events,
       CAST(row_number() OVER (PARTITION BY log_id ORDER BY n_cases DESC, activities) AS INTEGER) AS variant_rank
FROM v"""

DAILY_LOGS = _CASE_PARSED + """
SELECT log_day AS log_id, case_id, count(*) AS n_events, list(activity ORDER BY seq) AS activities
FROM ev GROUP BY log_day, case_id"""

SPLIT_CASES = _CASE_PARSED + """
SELECT case_id, count(DISTINCT log_day) AS n_days, min(log_day) AS first_day, max(log_day) AS last_day,
       count(*) AS n_events
FROM ev GROUP BY case_id HAVING count(DISTINCT log_day) >= 2"""

_RUN_ROWS = """
SELECT "partition", run_no, min(log_day) AS log_day, count(*) AS n_events, count(DISTINCT case_id) AS n_cases,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM runs GROUP BY "partition", run_no"""

DAY_RUNS = _CASE_PARSED + """,
lagged AS (SELECT *, lag(log_day) OVER (PARTITION BY "partition" ORDER BY seq) AS prev_day FROM ev),
runs AS (SELECT *, sum(CASE WHEN prev_day IS NULL OR prev_day <> log_day THEN 1 ELSE 0 END)
                   OVER (PARTITION BY "partition" ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run_no FROM lagged)
""" + _RUN_ROWS

IDLE_RUNS = _CASE_PARSED + """,
lagged AS (SELECT *, lag(log_day) OVER (PARTITION BY "partition" ORDER BY seq) AS prev_day,
                  lag(record_ts) OVER (PARTITION BY "partition" ORDER BY seq) AS prev_ts FROM ev),
runs AS (SELECT *, sum(CASE WHEN prev_day IS NULL OR prev_day <> log_day
                              OR epoch_us(record_ts) - epoch_us(prev_ts) > 10000000 THEN 1 ELSE 0 END)
                   OVER (PARTITION BY "partition" ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run_no FROM lagged)
""" + _RUN_ROWS

LATE_RECORDS = _CASE_PARSED + """,
s AS (SELECT *, max(log_day) OVER (PARTITION BY "partition" ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_day FROM ev)
SELECT "partition", seq, case_id, activity, log_day, seen_day,
       CAST(date_diff('day', CAST(log_day AS DATE), CAST(seen_day AS DATE)) AS INTEGER) AS days_behind
FROM s WHERE seen_day IS NOT NULL AND log_day < seen_day"""

# Hopping windows of 10 s every 3 s: the starts s = 3000 j with s <= t < s + 10000.
_HOP = """
SELECT e.*, make_timestamp(s.start_ms * 1000) AS window_start, make_timestamp((s.start_ms + 10000) * 1000) AS window_end,
       s.start_ms
FROM {src} e, LATERAL (SELECT CAST((floor(epoch_us(e.record_ts) / 3000000) - j) * 3000 AS BIGINT) AS start_ms
                       FROM range(0, 4) r(j)) s
WHERE s.start_ms * 1000 <= epoch_us(e.record_ts) AND epoch_us(e.record_ts) < (s.start_ms + 10000) * 1000"""

_WINDOW_KEY = "log_key || '[' || CAST(start_ms AS VARCHAR) || ',' || CAST(start_ms + {size} AS VARCHAR) || ')'"

WINDOW_ENTRIES = """
WITH r AS (SELECT DISTINCT * FROM log_records),
raw AS (SELECT decode(key) AS log_key, decode(value) AS v, "offset", "timestamp" AS record_ts
        FROM r WHERE key IS NOT NULL AND value IS NOT NULL),
w AS (""" + _HOP.format(src="raw") + """)
SELECT """ + _WINDOW_KEY.format(size=10000) + """ AS window_key, log_key, window_start, window_end,
       count(*) AS n_entries, list(v ORDER BY "offset") AS entries
FROM w GROUP BY log_key, window_start, window_end, start_ms"""

HOPPING_LOGS = _LOG_PARSED + """,
ek AS (SELECT log_id AS log_key, * FROM ev),
w AS (""" + _HOP.format(src="ek") + """)
SELECT """ + _WINDOW_KEY.format(size=10000) + """ AS window_key, log_key, window_start, window_end, case_id,
       count(*) AS n_events, list(activity ORDER BY seq) AS activities
FROM w GROUP BY log_key, window_start, window_end, start_ms, case_id"""

TUMBLING_LOGS = _LOG_PARSED + """,
w AS (SELECT log_id AS log_key, *, CAST(floor(epoch_us(record_ts) / 10000000) * 10000 AS BIGINT) AS start_ms FROM ev)
SELECT log_key, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 10000) * 1000) AS window_end,
       case_id, count(*) AS n_events, list(activity ORDER BY seq) AS activities
FROM w GROUP BY log_key, start_ms, case_id"""

# Directly-follows pairs, boundaries and loops over the log-keyed traces.
_STEPS = _LOG_PARSED + """,
s AS (SELECT log_id, case_id, activity, seq,
             lead(activity) OVER (PARTITION BY log_id, case_id ORDER BY seq) AS n1,
             lead(activity, 2) OVER (PARTITION BY log_id, case_id ORDER BY seq) AS n2,
             row_number() OVER (PARTITION BY log_id, case_id ORDER BY seq) AS rn,
             row_number() OVER (PARTITION BY log_id, case_id ORDER BY seq DESC) AS rrn
      FROM ev)
"""

ACTIVITIES = _LOG_PARSED + """
SELECT log_id, activity, count(*) AS n_events, count(DISTINCT case_id) AS n_cases FROM ev GROUP BY log_id, activity"""

BOUNDARIES = _STEPS + """
SELECT log_id, activity, sum(CASE WHEN rn = 1 THEN 1 ELSE 0 END) AS n_start,
       sum(CASE WHEN rrn = 1 THEN 1 ELSE 0 END) AS n_end
FROM s WHERE rn = 1 OR rrn = 1 GROUP BY log_id, activity"""

DIRECTLY_FOLLOWS = _STEPS + """
SELECT log_id, activity AS src, n1 AS dst, count(*) AS n FROM s WHERE n1 IS NOT NULL GROUP BY log_id, activity, n1"""

FOOTPRINT = _STEPS + """,
acts AS (SELECT DISTINCT log_id, activity FROM ev),
f AS (SELECT DISTINCT log_id, activity AS src, n1 AS dst FROM s WHERE n1 IS NOT NULL)
SELECT x.log_id, x.activity AS a, y.activity AS b,
       CASE WHEN ab.src IS NOT NULL AND ba.src IS NOT NULL THEN '||' WHEN ab.src IS NOT NULL THEN '->'
            WHEN ba.src IS NOT NULL THEN '<-' ELSE '#' END AS relation
FROM acts x JOIN acts y ON x.log_id = y.log_id
LEFT JOIN f ab ON ab.log_id = x.log_id AND ab.src = x.activity AND ab.dst = y.activity
LEFT JOIN f ba ON ba.log_id = x.log_id AND ba.src = y.activity AND ba.dst = x.activity"""

SHORT_LOOPS = _STEPS + """
SELECT log_id, 1 AS loop_length, activity AS first, activity AS second, count(*) AS n
FROM s WHERE n1 = activity GROUP BY log_id, activity
UNION ALL
SELECT log_id, 2 AS loop_length, least(activity, n1) AS first, greatest(activity, n1) AS second, count(*) AS n
FROM s WHERE n2 = activity AND n1 <> activity GROUP BY log_id, least(activity, n1), greatest(activity, n1)"""

LATEST_ARTEFACTS = """
WITH r AS (SELECT DISTINCT * FROM artefact_records WHERE key IS NOT NULL),
g AS (SELECT topic, key, arg_max("offset", "offset") AS src_offset, count(*) AS n_versions FROM r GROUP BY topic, key)
SELECT g.topic, decode(g.key) AS key, r.value, g.src_offset, r."timestamp" AS published_at, g.n_versions
FROM g JOIN r ON r.topic = g.topic AND r.key = g.key AND r."offset" = g.src_offset
WHERE r.value IS NOT NULL"""

# Day-and-cohort logs of the shared events, identical rows kept as repeats.
_COHORT = """
WITH e AS (
  SELECT strftime(ts, '%Y-%m-%d') || '/' || CAST(floor(user_id / 10) AS BIGINT) AS log_id,
         CAST(user_id AS VARCHAR) AS case_id, event_type AS activity, event_id, ts
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL),
s AS (SELECT *, lead(activity) OVER (PARTITION BY log_id, case_id ORDER BY event_id, ts, activity) AS n1 FROM e),
f AS (SELECT log_id, activity AS src, n1 AS dst, count(*) AS n FROM s WHERE n1 IS NOT NULL GROUP BY ALL)
"""

COHORT_DAILY_FOLLOWS = _COHORT + "SELECT log_id, src, dst, n FROM f"

# Alpha places by exhaustive search over activity subsets (as bitmasks), for logs of few activities.
COHORT_DAILY_PLACES = _COHORT + """,
acts AS (SELECT log_id, activity, CAST(row_number() OVER (PARTITION BY log_id ORDER BY activity) - 1 AS INTEGER) AS i
         FROM (SELECT DISTINCT log_id, activity FROM e)),
n AS (SELECT log_id, count(*) AS k FROM acts GROUP BY log_id),
fi AS (SELECT f.log_id, a.i AS x, b.i AS y FROM f JOIN acts a ON a.log_id = f.log_id AND a.activity = f.src
                                           JOIN acts b ON b.log_id = f.log_id AND b.activity = f.dst),
sets AS (SELECT n.log_id, m FROM n, range(1, CAST(pow(2, n.k) AS BIGINT)) r(m)),
member AS (SELECT s.log_id, s.m, a.i FROM sets s JOIN acts a ON a.log_id = s.log_id WHERE (s.m >> a.i) & 1 = 1),
ok AS (SELECT log_id, m FROM sets s WHERE NOT EXISTS (
         SELECT 1 FROM member p JOIN member q ON p.log_id = q.log_id AND p.m = q.m
         JOIN fi ON fi.log_id = p.log_id AND fi.x = p.i AND fi.y = q.i
         WHERE p.log_id = s.log_id AND p.m = s.m)),
causal AS (SELECT log_id, x, y FROM fi WHERE NOT EXISTS (
             SELECT 1 FROM fi r WHERE r.log_id = fi.log_id AND r.x = fi.y AND r.y = fi.x)),
pairs AS (SELECT a.log_id, a.m AS am, b.m AS bm FROM ok a JOIN ok b ON a.log_id = b.log_id
          WHERE NOT EXISTS (SELECT 1 FROM member p JOIN member q ON p.log_id = q.log_id
                            WHERE p.log_id = a.log_id AND p.m = a.m AND q.m = b.m
                              AND NOT EXISTS (SELECT 1 FROM causal c WHERE c.log_id = p.log_id AND c.x = p.i AND c.y = q.i))),
maximal AS (SELECT * FROM pairs p WHERE NOT EXISTS (
              SELECT 1 FROM pairs o WHERE o.log_id = p.log_id AND (o.am | p.am) = o.am AND (o.bm | p.bm) = o.bm
                                      AND (o.am <> p.am OR o.bm <> p.bm)))
SELECT log_id, '([' || (SELECT string_agg(activity, ', ' ORDER BY activity) FROM acts a
                        WHERE a.log_id = maximal.log_id AND (maximal.am >> a.i) & 1 = 1)
       || '],[' || (SELECT string_agg(activity, ', ' ORDER BY activity) FROM acts a
                    WHERE a.log_id = maximal.log_id AND (maximal.bm >> a.i) & 1 = 1) || '])' AS label
FROM maximal"""
