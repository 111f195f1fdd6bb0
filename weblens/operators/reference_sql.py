"""Reference SQL for the reports, written for DuckDB over the same tables.

Each constant states, in plain SQL over views named ``access_lines``,
``log_files`` and ``month_names``, what one report returns.  The test suite
runs both and compares them; the Spark jobs do not use these.
"""

# Every delivered line with its parsed fields and its wall-clock time.
PARSED_LINES_CTE = r"""
parsed_fields AS (
  SELECT
    a.*,
    regexp_extract(value, '^(\S+)\s', 1) AS host,
    regexp_extract(value, '\[([^\]\s]+ [+-]\d{4})\]', 1) AS "timestamp",
    regexp_extract(value, '"(.*?)"\s\d{3}(\s|$)', 1) AS request,
    TRY_CAST(NULLIF(regexp_extract(value, '"\s(\d{3})(\s|$)', 1), '') AS INTEGER) AS status,
    TRY_CAST(NULLIF(regexp_extract(value, '"\s\d{3}\s(\d+)(\s|$)', 1), '') AS BIGINT) AS content_size
  FROM access_lines a
),
parsed_clock AS (
  SELECT
    *,
    regexp_extract(request, '^(\S+)\s+(\S.*?)(\s+(HTTP/\S+))?\s*$', 1) AS method,
    regexp_extract(request, '^(\S+)\s+(\S.*?)(\s+(HTTP/\S+))?\s*$', 2) AS endpoint,
    regexp_extract(request, '^(\S+)\s+(\S.*?)(\s+(HTTP/\S+))?\s*$', 4) AS protocol,
    regexp_extract(split_part("timestamp", ' ', 1), '^(\d{2})/(.{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$', 1) AS c_dd,
    regexp_extract(split_part("timestamp", ' ', 1), '^(\d{2})/(.{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$', 2) AS c_mon,
    regexp_extract(split_part("timestamp", ' ', 1), '^(\d{2})/(.{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$', 3) AS c_yyyy,
    regexp_extract(split_part("timestamp", ' ', 1), '^(\d{2})/(.{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$', 4) AS c_hh,
    regexp_extract(split_part("timestamp", ' ', 1), '^(\d{2})/(.{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$', 5) AS c_mi,
    regexp_extract(split_part("timestamp", ' ', 1), '^(\d{2})/(.{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$', 6) AS c_ss
  FROM parsed_fields
),
parsed_lines AS (
  SELECT
    p.*,
    CASE WHEN TRY_CAST(c_hh AS INTEGER) <= 23 AND TRY_CAST(c_mi AS INTEGER) <= 59
              AND TRY_CAST(c_ss AS INTEGER) <= 59 AND m.month IS NOT NULL
         THEN TRY_CAST(printf('%s-%02d-%s %s:%s:%s', c_yyyy, m.month, c_dd, c_hh, c_mi, c_ss) AS TIMESTAMP)
    END AS time,
    CASE WHEN regexp_matches("timestamp", '[+-]\d{4}$')
         THEN (CASE WHEN substr("timestamp", -5, 1) = '+' THEN 1 ELSE -1 END)
              * (CAST(substr("timestamp", -4, 2) AS INTEGER) * 3600 + CAST(substr("timestamp", -2, 2) AS INTEGER) * 60)
    END AS offset_seconds
  FROM parsed_clock p
  LEFT JOIN month_names m ON m.abbr = p.c_mon
)"""

# The clean request table: lines with a status, missing sizes as 0.
CLEAN_CTE = PARSED_LINES_CTE + r""",
clean AS (
  SELECT line_id, log_file, line_no, received_at, value, "timestamp", offset_seconds,
         host, method, endpoint, protocol, status, COALESCE(content_size, 0) AS content_size, time
  FROM parsed_lines
  WHERE status IS NOT NULL
)"""

_CLEAN_COLUMNS = "host, method, endpoint, protocol, status, content_size, time"

PARSE_LOGS_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT host, "timestamp", method, endpoint, protocol, status, content_size FROM parsed_lines"""

CLEAN_REQUESTS_SQL = "WITH " + CLEAN_CTE + f"\nSELECT {_CLEAN_COLUMNS} FROM clean"

SAMPLE_LINES_SQL = """
SELECT log_file, line_no, value FROM access_lines ORDER BY log_file, line_no, line_id LIMIT 15"""

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(7 AS INTEGER) AS n_columns FROM access_lines"

NULL_LINE_COUNT_SQL = "SELECT count(*) FILTER (WHERE value IS NULL) AS n_null_lines FROM access_lines"

BAD_ROWS_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT host, "timestamp", method, endpoint, protocol, status, content_size FROM parsed_lines
WHERE status IS NULL OR content_size IS NULL OR host IS NULL OR "timestamp" IS NULL
   OR method IS NULL OR endpoint IS NULL OR protocol IS NULL"""

NULL_COUNTS_SQL = "WITH " + PARSED_LINES_CTE + """,
staged AS (
  SELECT 'parsed' AS stage, host, "timestamp", method, endpoint, protocol, status, content_size FROM parsed_lines
  UNION ALL
  SELECT 'status_dropped', host, "timestamp", method, endpoint, protocol, status, content_size
  FROM parsed_lines WHERE status IS NOT NULL
  UNION ALL
  SELECT 'size_filled', host, "timestamp", method, endpoint, protocol, status, COALESCE(content_size, 0)
  FROM parsed_lines WHERE status IS NOT NULL
),
stages AS (SELECT * FROM (VALUES ('parsed'), ('status_dropped'), ('size_filled')) v(stage))
SELECT s.stage,
  count(*) FILTER (WHERE x.stage IS NOT NULL AND x.host IS NULL) AS host,
  count(*) FILTER (WHERE x.stage IS NOT NULL AND x."timestamp" IS NULL) AS "timestamp",
  count(*) FILTER (WHERE x.stage IS NOT NULL AND x.method IS NULL) AS method,
  count(*) FILTER (WHERE x.stage IS NOT NULL AND x.endpoint IS NULL) AS endpoint,
  count(*) FILTER (WHERE x.stage IS NOT NULL AND x.protocol IS NULL) AS protocol,
  count(*) FILTER (WHERE x.stage IS NOT NULL AND x.status IS NULL) AS status,
  count(*) FILTER (WHERE x.stage IS NOT NULL AND x.content_size IS NULL) AS content_size
FROM stages s LEFT JOIN staged x ON x.stage = s.stage
GROUP BY s.stage"""

LINES_MISSING_STATUS_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT value FROM parsed_lines WHERE status IS NULL"""

LINES_MISSING_SIZE_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT value FROM parsed_lines WHERE content_size IS NULL"""

PATTERN_COVERAGE_SQL = "WITH " + PARSED_LINES_CTE + """,
m AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE host <> '') AS host,
    count(*) FILTER (WHERE "timestamp" <> '') AS ts,
    count(*) FILTER (WHERE regexp_matches(value, '"(.*?)"\\s\\d{3}(\\s|$)')) AS request,
    count(*) FILTER (WHERE status IS NOT NULL) AS status,
    count(*) FILTER (WHERE content_size IS NOT NULL) AS content_size
  FROM parsed_lines
)
SELECT 'host' AS field, host AS n_matched, n - host AS n_unmatched FROM m
UNION ALL SELECT 'timestamp', ts, n - ts FROM m
UNION ALL SELECT 'request', request, n - request FROM m
UNION ALL SELECT 'status', status, n - status FROM m
UNION ALL SELECT 'content_size', content_size, n - content_size FROM m"""

AUDIT_LOGS_SQL = "WITH " + PARSED_LINES_CTE + """,
m AS (
  SELECT count(*) AS raw_lines,
    count(*) FILTER (WHERE value IS NULL) AS null_lines,
    count(*) FILTER (WHERE status IS NULL) AS missing_status,
    count(*) FILTER (WHERE content_size IS NULL) AS missing_size,
    count(*) FILTER (WHERE status IS NULL OR content_size IS NULL) AS bad_rows,
    count(*) FILTER (WHERE status IS NOT NULL) AS clean_rows,
    count(*) FILTER (WHERE status IS NOT NULL AND time IS NULL) AS null_time
  FROM parsed_lines
)
SELECT 'raw_lines' AS metric, raw_lines AS n FROM m
UNION ALL SELECT 'null_lines', null_lines FROM m
UNION ALL SELECT 'missing_status', missing_status FROM m
UNION ALL SELECT 'missing_size', missing_size FROM m
UNION ALL SELECT 'bad_rows', bad_rows FROM m
UNION ALL SELECT 'clean_rows', clean_rows FROM m
UNION ALL SELECT 'null_time', null_time FROM m"""

BLANK_COUNTS_SQL = "WITH " + CLEAN_CTE + """
SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE host = '') AS blank_host,
  count(*) FILTER (WHERE method = '') AS blank_method,
  count(*) FILTER (WHERE endpoint = '') AS blank_endpoint,
  count(*) FILTER (WHERE protocol = '') AS blank_protocol
FROM clean"""

NON_OK_REQUESTS_SQL = "WITH " + CLEAN_CTE + f"\nSELECT {_CLEAN_COLUMNS} FROM clean WHERE status <> 200"

NOT_FOUND_REQUESTS_SQL = "WITH " + CLEAN_CTE + f"\nSELECT {_CLEAN_COLUMNS} FROM clean WHERE status = 404"

CONTENT_SIZE_STATS_SQL = "WITH " + CLEAN_CTE + """
SELECT min(content_size) AS min_content_size, max(content_size) AS max_content_size,
  avg(content_size) AS mean_content_size, stddev_samp(content_size) AS std_content_size,
  count(content_size) AS count_content_size
FROM clean"""

CONTENT_SIZE_SUMMARY_SQL = "WITH " + CLEAN_CTE + """,
s AS (SELECT count(content_size) AS c, avg(content_size) AS m, stddev_samp(content_size) AS sd,
             min(content_size) AS lo, max(content_size) AS hi FROM clean)
SELECT 'count' AS summary, CAST(c AS DOUBLE) AS content_size FROM s
UNION ALL SELECT 'mean', m FROM s
UNION ALL SELECT 'stddev', sd FROM s
UNION ALL SELECT 'min', CAST(lo AS DOUBLE) FROM s
UNION ALL SELECT 'max', CAST(hi AS DOUBLE) FROM s"""

CONTENT_SIZE_BY_STATUS_SQL = "WITH " + CLEAN_CTE + """
SELECT status, count(*) AS n_requests, min(content_size) AS min_content_size,
  max(content_size) AS max_content_size, avg(content_size) AS mean_content_size,
  stddev_samp(content_size) AS std_content_size
FROM clean GROUP BY status"""

STATUS_FREQUENCY_SQL = "WITH " + CLEAN_CTE + """
SELECT status, count(*) AS n_requests FROM clean GROUP BY status ORDER BY status"""

DISTINCT_STATUS_COUNT_SQL = "WITH " + CLEAN_CTE + """
SELECT count(DISTINCT status) AS n_statuses FROM clean"""

STATUS_LOG_FREQUENCY_SQL = "WITH " + CLEAN_CTE + """
SELECT status, count(*) AS n_requests, ln(count(*)) AS log_count FROM clean GROUP BY status ORDER BY status"""

STATUS_RANKING_SQL = "WITH " + CLEAN_CTE + """,
f AS (SELECT status, count(*) AS n_requests FROM clean GROUP BY status)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, status) AS INTEGER) AS position,
  status, n_requests, ln(n_requests) AS log_count
FROM f ORDER BY position"""

STATUS_BY_DATE_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(time AS DATE) AS date, status, count(*) AS n_requests FROM clean GROUP BY 1, 2"""

UNIQUE_HOST_COUNT_SQL = "WITH " + CLEAN_CTE + "\nSELECT count(DISTINCT host) AS n_hosts FROM clean"

HOST_DAYS_SQL = "WITH " + CLEAN_CTE + """
SELECT DISTINCT host, CAST(day(time) AS INTEGER) AS day FROM clean"""

DAILY_UNIQUE_HOSTS_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(day(time) AS INTEGER) AS day, count(DISTINCT host) AS total_hosts FROM clean
GROUP BY 1 ORDER BY 1 NULLS LAST"""

DAILY_REQUESTS_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(day(time) AS INTEGER) AS day, count(*) AS total_reqs FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST"""

AVG_DAILY_REQUESTS_PER_HOST_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(day(time) AS INTEGER) AS day, count(*) AS total_reqs, count(DISTINCT host) AS total_hosts,
  count(*) / count(DISTINCT host) AS avg_reqs
FROM clean WHERE time IS NOT NULL GROUP BY 1 ORDER BY 1"""

DAILY_REQUESTS_BY_DATE_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(time AS DATE) AS date, count(*) AS total_reqs FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST"""

DAILY_UNIQUE_HOSTS_BY_DATE_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(time AS DATE) AS date, count(DISTINCT host) AS total_hosts FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST"""

AVG_DAILY_REQUESTS_PER_HOST_BY_DATE_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(time AS DATE) AS date, count(*) AS total_reqs, count(DISTINCT host) AS total_hosts,
  count(*) / count(DISTINCT host) AS avg_reqs
FROM clean WHERE time IS NOT NULL GROUP BY 1 ORDER BY 1"""

HOURLY_REQUESTS_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(hour(time) AS INTEGER) AS hour, count(*) AS n_requests FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST"""

BYTES_BY_DATE_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(time AS DATE) AS date, count(*) AS n_requests, CAST(sum(content_size) AS BIGINT) AS total_bytes
FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST"""

NOT_FOUND_COUNT_SQL = "WITH " + CLEAN_CTE + "\nSELECT count(*) AS n_requests FROM clean WHERE status = 404"

NOT_FOUND_BY_DAY_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(day(time) AS INTEGER) AS day, count(*) AS n_requests FROM clean WHERE status = 404
GROUP BY 1 ORDER BY 1 NULLS LAST"""

NOT_FOUND_BY_HOUR_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(hour(time) AS INTEGER) AS hour, count(*) AS n_requests FROM clean WHERE status = 404
GROUP BY 1 ORDER BY 1 NULLS LAST"""

NOT_FOUND_BY_DATE_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(time AS DATE) AS date, count(*) AS n_requests FROM clean WHERE status = 404
GROUP BY 1 ORDER BY 1 NULLS LAST"""

NOT_FOUND_BY_DATE_HOUR_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour, count(*) AS n_requests
FROM clean WHERE status = 404 AND time IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

NOT_FOUND_SHARE_BY_DATE_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(time AS DATE) AS date, count(*) AS total_reqs,
  count(*) FILTER (WHERE status = 404) AS n_not_found,
  (count(*) FILTER (WHERE status = 404)) / count(*) AS share
FROM clean WHERE time IS NOT NULL GROUP BY 1 ORDER BY 1"""

NOT_FOUND_SPIKE_HOURS_SQL = "WITH " + CLEAN_CTE + """,
h AS (SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour, count(*) AS n_requests
      FROM clean WHERE status = 404 AND time IS NOT NULL GROUP BY 1, 2),
s AS (SELECT avg(n_requests) AS m, stddev_samp(n_requests) AS sd FROM h)
SELECT date, hour, n_requests, (n_requests - m) / sd AS z
FROM h, s WHERE sd IS NOT NULL AND sd > 0 AND n_requests > m + 3 * sd ORDER BY date, hour"""

BROKEN_LINK_REPORT_SQL = "WITH " + CLEAN_CTE + """
SELECT endpoint, count(*) AS n_not_found, count(DISTINCT host) AS n_hosts,
  min(time) AS first_seen, max(time) AS last_seen
FROM clean WHERE status = 404 GROUP BY endpoint"""

ENDPOINT_ERROR_RATES_SQL = "WITH " + CLEAN_CTE + """
SELECT endpoint, count(*) AS n_requests,
  count(*) FILTER (WHERE status <> 200) AS n_non_ok,
  count(*) FILTER (WHERE status = 404) AS n_not_found,
  (count(*) FILTER (WHERE status = 404)) / count(*) AS not_found_share
FROM clean GROUP BY endpoint"""

TOP_HOSTS_SQL = "WITH " + CLEAN_CTE + """
SELECT host, count(*) AS n_requests FROM clean GROUP BY host ORDER BY n_requests DESC, host LIMIT 10"""

TOP_HOSTS_DOTTED_SQL = "WITH " + CLEAN_CTE + """
SELECT CASE WHEN regexp_matches(host, '^\\S+\\.\\S{2,}$') THEN host ELSE '' END AS host, count(*) AS n_requests
FROM clean GROUP BY 1 ORDER BY n_requests DESC, host LIMIT 10"""

TOP_ENDPOINTS_SQL = "WITH " + CLEAN_CTE + """
SELECT endpoint, count(*) AS n_requests FROM clean GROUP BY endpoint ORDER BY n_requests DESC, endpoint LIMIT 20"""

TOP_ERROR_ENDPOINTS_SQL = "WITH " + CLEAN_CTE + """
SELECT endpoint, count(*) AS n_requests FROM clean WHERE status <> 200
GROUP BY endpoint ORDER BY n_requests DESC, endpoint LIMIT 10"""

TOP_NOT_FOUND_ENDPOINTS_SQL = "WITH " + CLEAN_CTE + """
SELECT endpoint, count(*) AS n_requests FROM clean WHERE status = 404
GROUP BY endpoint ORDER BY n_requests DESC, endpoint LIMIT 20"""

TOP_NOT_FOUND_HOSTS_SQL = "WITH " + CLEAN_CTE + """
SELECT host, count(*) AS n_requests FROM clean WHERE status = 404
GROUP BY host ORDER BY n_requests DESC, host LIMIT 20"""

TOP_NOT_FOUND_HOST_ENDPOINTS_SQL = "WITH " + CLEAN_CTE + """
SELECT host, endpoint, count(*) AS n_requests FROM clean WHERE status = 404
GROUP BY host, endpoint ORDER BY n_requests DESC, host, endpoint LIMIT 20"""

TOP_NOT_FOUND_DAYS_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(day(time) AS INTEGER) AS day, count(*) AS n_requests FROM clean WHERE status = 404
GROUP BY 1 ORDER BY n_requests DESC, day NULLS LAST LIMIT 3"""

TOP_ENDPOINTS_BY_BYTES_SQL = "WITH " + CLEAN_CTE + """
SELECT endpoint, CAST(sum(content_size) AS BIGINT) AS total_bytes, count(*) AS n_requests
FROM clean GROUP BY endpoint ORDER BY total_bytes DESC, endpoint LIMIT 20"""

TOP_HOSTS_PER_DATE_SQL = "WITH " + CLEAN_CTE + """,
c AS (SELECT CAST(time AS DATE) AS date, host, count(*) AS n_requests FROM clean
      WHERE time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY n_requests DESC, host) AS INTEGER) AS rank,
             host, n_requests FROM c)
SELECT * FROM r WHERE rank <= 10"""

HOST_SESSIONS_SQL = "WITH " + CLEAN_CTE + """,
t AS (SELECT host, time, lag(time) OVER (PARTITION BY host ORDER BY time) AS prev FROM clean WHERE time IS NOT NULL),
f AS (SELECT host, time,
        CASE WHEN prev IS NULL OR time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts FROM t),
g AS (SELECT host, time, sum(starts) OVER (PARTITION BY host ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT host, min(time) AS session_start, max(time) AS session_end, count(*) AS n_requests
FROM g GROUP BY host, sid"""

VALIDATE_FILE_MANIFEST_SQL = """
WITH per_file AS (
  SELECT log_file, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines, max(line_no) AS max_line_no
  FROM access_lines GROUP BY log_file
),
listed AS (SELECT DISTINCT file_name AS log_file FROM log_files)
SELECT COALESCE(l.log_file, p.log_file) AS log_file,
  l.log_file IS NOT NULL AS listed,
  p.log_file IS NOT NULL AS has_lines,
  COALESCE(p.n_rows, 0) AS n_rows,
  COALESCE(p.n_lines, 0) AS n_lines,
  p.max_line_no,
  COALESCE(p.max_line_no - p.n_lines, 0) AS n_missing_line_no,
  COALESCE(p.n_rows - p.n_lines, 0) AS n_repeated_rows
FROM listed l FULL OUTER JOIN per_file p ON l.log_file = p.log_file"""

DEDUPE_REDELIVERED_LINES_SQL = """
SELECT line_id, log_file, line_no, received_at, value FROM access_lines
QUALIFY row_number() OVER (PARTITION BY line_id) = 1"""

TRAFFIC_BY_SERVER_SQL = "WITH " + CLEAN_CTE + """
SELECT f.server, CAST(c.time AS DATE) AS date, count(*) AS n_requests,
  CAST(sum(c.content_size) AS BIGINT) AS n_bytes, count(*) FILTER (WHERE c.status <> 200) AS n_non_ok
FROM clean c LEFT JOIN log_files f ON f.file_name = c.log_file
GROUP BY 1, 2"""

LATE_ARRIVAL_BY_DATE_SQL = "WITH " + CLEAN_CTE + """,
l AS (SELECT time, (epoch_us(received_at) - (epoch_us(time) - CAST(offset_seconds AS BIGINT) * 1000000)) / 1000000.0 AS lateness
      FROM clean WHERE time IS NOT NULL AND offset_seconds IS NOT NULL)
SELECT CAST(time AS DATE) AS date, count(*) AS n_requests,
  count(*) FILTER (WHERE lateness > 86400) AS n_late, max(lateness) / 3600.0 AS max_lateness_hours
FROM l GROUP BY 1 ORDER BY 1"""

LATE_LINES_SQL = "WITH " + PARSED_LINES_CTE + """,
l AS (SELECT line_id, log_file, line_no, value,
        CAST(floor(epoch(received_at)) - (epoch(time) - offset_seconds) AS BIGINT) AS lateness_seconds
      FROM parsed_lines WHERE time IS NOT NULL AND offset_seconds IS NOT NULL)
SELECT * FROM l WHERE lateness_seconds > 86400"""

QUARANTINE_REJECTED_LINES_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT line_id, log_file, line_no, value, host, "timestamp", method, endpoint, protocol, content_size
FROM parsed_lines WHERE status IS NULL"""

UPSERT_DAILY_HOST_TRAFFIC_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(time AS DATE) AS date, host, count(*) AS n_requests, CAST(sum(content_size) AS BIGINT) AS n_bytes,
  count(*) FILTER (WHERE status = 404) AS n_not_found
FROM clean WHERE time IS NOT NULL GROUP BY 1, 2"""

STREAM_NOT_FOUND_BY_HOUR_WINDOW_SQL = "WITH " + CLEAN_CTE + """
SELECT date_trunc('hour', time) AS window_start, date_trunc('hour', time) + INTERVAL 1 HOUR AS window_end,
  count(*) AS n_requests
FROM clean WHERE status = 404 AND time IS NOT NULL GROUP BY 1, 2"""

CHART_SERIES_SQL = "WITH " + CLEAN_CTE + """,
f AS (SELECT status, count(*) AS n FROM clean GROUP BY status),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, status) AS INTEGER) AS position, status, n FROM f),
d AS (SELECT CAST(day(time) AS INTEGER) AS day, count(*) / count(DISTINCT host) AS avg_reqs
      FROM clean WHERE time IS NOT NULL GROUP BY 1),
nd AS (SELECT CAST(day(time) AS INTEGER) AS day, count(*) AS n FROM clean
       WHERE status = 404 AND time IS NOT NULL GROUP BY 1),
nh AS (SELECT CAST(hour(time) AS INTEGER) AS hour, count(*) AS n FROM clean
       WHERE status = 404 AND time IS NOT NULL GROUP BY 1)
SELECT 'status_count' AS chart, position, CAST(status AS VARCHAR) AS x, CAST(n AS DOUBLE) AS y FROM r
UNION ALL SELECT 'status_log_count', position, CAST(status AS VARCHAR), ln(n) FROM r
UNION ALL SELECT 'avg_daily_requests', CAST(row_number() OVER (ORDER BY day) AS INTEGER), CAST(day AS VARCHAR), avg_reqs FROM d
UNION ALL SELECT 'not_found_by_day', CAST(row_number() OVER (ORDER BY day) AS INTEGER), CAST(day AS VARCHAR), CAST(n AS DOUBLE) FROM nd
UNION ALL SELECT 'not_found_by_hour', CAST(row_number() OVER (ORDER BY hour) AS INTEGER), CAST(hour AS VARCHAR), CAST(n AS DOUBLE) FROM nh"""

_COMBINED = r"""'"\s\d{3}\s(?:\d+|-)\s+"([^"]*)"\s+"(.*)"\s*$'"""

TOP_USER_AGENTS_SQL = "WITH " + CLEAN_CTE + f"""
SELECT regexp_extract(value, {_COMBINED}, 2) AS agent, count(*) AS n_requests
FROM clean WHERE regexp_matches(value, {_COMBINED})
GROUP BY 1 ORDER BY n_requests DESC, agent LIMIT 20"""

TOP_REFERRERS_SQL = "WITH " + CLEAN_CTE + f"""
SELECT regexp_extract(value, {_COMBINED}, 1) AS referrer, count(*) AS n_requests
FROM clean WHERE regexp_matches(value, {_COMBINED}) AND regexp_extract(value, {_COMBINED}, 1) NOT IN ('', '-')
GROUP BY 1 ORDER BY n_requests DESC, referrer LIMIT 20"""

NOT_FOUND_STORMS_SQL = "WITH " + CLEAN_CTE + """,
h AS (SELECT date_trunc('hour', time) AS hs, count(*) AS n FROM clean
      WHERE status = 404 AND time IS NOT NULL GROUP BY 1),
s AS (SELECT avg(n) AS m, stddev_samp(n) AS sd FROM h),
sp AS (SELECT hs, n FROM h, s WHERE sd IS NOT NULL AND sd > 0 AND n > m + 3 * sd),
g AS (SELECT hs, n, CAST(epoch(hs) / 3600 AS BIGINT) - row_number() OVER (ORDER BY hs) AS grp FROM sp),
st AS (SELECT grp, min(hs) AS storm_start, max(hs) + INTERVAL 1 HOUR AS storm_end,
              CAST(count(*) AS INTEGER) AS n_hours, sum(n) AS n_requests FROM g GROUP BY grp),
e AS (SELECT g.grp, c.endpoint, count(*) AS k FROM clean c JOIN g ON date_trunc('hour', c.time) = g.hs
      WHERE c.status = 404 GROUP BY 1, 2),
t AS (SELECT grp, endpoint, k, row_number() OVER (PARTITION BY grp ORDER BY k DESC, endpoint) AS r FROM e)
SELECT st.storm_start, st.storm_end, st.n_hours, CAST(st.n_requests AS BIGINT) AS n_requests,
       t.endpoint AS top_endpoint, t.k AS top_endpoint_requests
FROM st JOIN t ON t.grp = st.grp AND t.r = 1 ORDER BY st.storm_start"""

ENDPOINT_NORMALISED_COUNTS_SQL = "WITH " + CLEAN_CTE + """,
p AS (SELECT endpoint, status, split_part(split_part(endpoint, '?', 1), '#', 1) AS path FROM clean),
n AS (SELECT endpoint, status, path,
             rtrim(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '/') AS folded FROM p)
SELECT CASE WHEN folded = '' AND path <> '' THEN '/' ELSE folded END AS path,
       count(*) AS n_requests, count(DISTINCT endpoint) AS n_variants,
       count(*) FILTER (WHERE status = 404) AS n_not_found
FROM n GROUP BY 1"""

_BOT = "'[Bb][Oo][Tt]|[Cc][Rr][Aa][Ww][Ll]|[Ss][Pp][Ii][Dd][Ee][Rr]|[Ss][Ll][Uu][Rr][Pp]'"

BOT_TRAFFIC_BY_DATE_SQL = "WITH " + CLEAN_CTE + f"""
SELECT CAST(time AS DATE) AS date,
  CASE WHEN NOT regexp_matches(value, {_COMBINED}) THEN 'no_agent'
       WHEN regexp_matches(regexp_extract(value, {_COMBINED}, 2), {_BOT}) THEN 'bot'
       ELSE 'other' END AS client_class,
  count(*) AS n_requests, CAST(sum(content_size) AS BIGINT) AS n_bytes
FROM clean GROUP BY 1, 2"""

SERVER_CLOCK_SKEW_SQL = "WITH " + CLEAN_CTE + """,
l AS (SELECT log_file, time,
             (epoch_us(received_at) - (epoch_us(time) - CAST(offset_seconds AS BIGINT) * 1000000)) / 1000000.0 AS lateness
      FROM clean WHERE time IS NOT NULL AND offset_seconds IS NOT NULL)
SELECT f.server, CAST(l.time AS DATE) AS date, count(*) AS n_requests,
  count(*) FILTER (WHERE lateness < 0) AS n_clock_ahead,
  count(*) FILTER (WHERE lateness > 86400) AS n_late_day,
  min(lateness) AS min_lateness_seconds, max(lateness) AS max_lateness_seconds,
  avg(lateness) AS mean_lateness_seconds
FROM l LEFT JOIN log_files f ON f.file_name = l.log_file
GROUP BY 1, 2"""

# The reports written by the report bundle, each with its row count.
_BUNDLED = {
    "content_size_stats": CONTENT_SIZE_STATS_SQL,
    "status_frequency": STATUS_FREQUENCY_SQL,
    "status_log_frequency": STATUS_LOG_FREQUENCY_SQL,
    "top_hosts": TOP_HOSTS_SQL,
    "top_endpoints": TOP_ENDPOINTS_SQL,
    "top_error_endpoints": TOP_ERROR_ENDPOINTS_SQL,
    "avg_daily_requests_per_host": AVG_DAILY_REQUESTS_PER_HOST_SQL,
    "not_found_count": NOT_FOUND_COUNT_SQL,
    "top_not_found_endpoints": TOP_NOT_FOUND_ENDPOINTS_SQL,
    "top_not_found_hosts": TOP_NOT_FOUND_HOSTS_SQL,
    "not_found_by_day": NOT_FOUND_BY_DAY_SQL,
    "top_not_found_days": TOP_NOT_FOUND_DAYS_SQL,
    "not_found_by_hour": NOT_FOUND_BY_HOUR_SQL,
}
REPORT_BUNDLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({sql})" for name, sql in _BUNDLED.items()
)

MERGE_SERVER_LOGS_SQL = "WITH " + PARSED_LINES_CTE + """,
lines AS (SELECT DISTINCT line_id, value, time - to_seconds(offset_seconds) AS instant FROM parsed_lines WHERE time IS NOT NULL AND offset_seconds IS NOT NULL)
SELECT CAST(instant AS DATE) AS archive_date, row_number() OVER (PARTITION BY CAST(instant AS DATE) ORDER BY instant, line_id) AS line_no, instant AS event_at, line_id, value
FROM lines"""

LANDED_LINES_SQL = """
SELECT line_id, log_file, line_no, received_at, value, CAST(received_at AS DATE) AS received_date FROM access_lines"""

ANONYMISED_LOGS_SQL = "WITH " + CLEAN_CTE + """
SELECT sha256('example-secret' || host) AS host_key, method, split_part(endpoint, '?', 1) AS path, protocol, status, content_size, time FROM clean"""

LOG_FOLDER_SQL = "WITH " + CLEAN_CTE + f"\nSELECT log_file, {_CLEAN_COLUMNS} FROM clean"

PEAK_LOAD_BY_SERVER_SQL = "WITH " + CLEAN_CTE + """,
r AS (SELECT DISTINCT line_id, split_part(log_file, '/', 1) AS server, time, content_size FROM clean WHERE time IS NOT NULL),
s AS (SELECT server, time, count(*) AS n, sum(content_size) AS bytes FROM r GROUP BY ALL),
w AS (SELECT server, time, n, CAST(sum(n) OVER minute AS BIGINT) AS requests, CAST(sum(bytes) OVER minute AS BIGINT) AS bytes FROM s
      WINDOW minute AS (PARTITION BY server ORDER BY time RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING)),
o AS (SELECT *, CAST(time AS DATE) AS date, row_number() OVER (PARTITION BY server, CAST(time AS DATE) ORDER BY requests DESC, time) AS place FROM w),
d AS (SELECT server, date, CAST(sum(n) AS BIGINT) AS n_requests FROM o GROUP BY ALL)
SELECT server, date, n_requests, requests AS peak_requests, time AS peak_start, bytes AS peak_bytes FROM o JOIN d USING (server, date) WHERE place = 1"""

MISSING_PAGE_SCANS_SQL = "WITH " + CLEAN_CTE + """,
t AS (SELECT host, time, endpoint, lag(time) OVER (PARTITION BY host ORDER BY time) AS prev FROM clean WHERE time IS NOT NULL AND status = 404),
r AS (SELECT *, count(*) FILTER (WHERE prev IS NULL OR time - prev > INTERVAL 10 MINUTE) OVER (PARTITION BY host ORDER BY time) AS run FROM t)
SELECT host, min(time) AS scan_start, max(time) AS scan_end, count(*) AS n_requests, count(DISTINCT endpoint) AS n_endpoints
FROM r GROUP BY host, run HAVING count(DISTINCT endpoint) >= 3"""

HOST_RETENTION_BY_WEEK_SQL = "WITH " + CLEAN_CTE + """,
w AS (SELECT DISTINCT host, CAST(date_trunc('week', time) AS DATE) AS week FROM clean WHERE time IS NOT NULL),
f AS (SELECT host, min(week) AS cohort_week FROM w GROUP BY host),
c AS (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_hosts FROM f)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_no, count(*) AS n_hosts, cohort_hosts, count(*) / cohort_hosts AS share
FROM w JOIN c USING (host) GROUP BY cohort_week, week, cohort_hosts"""

RELATED_PAGES_SQL = "WITH " + CLEAN_CTE + """,
t AS (SELECT *, lag(time) OVER (PARTITION BY host ORDER BY time) AS prev FROM clean WHERE time IS NOT NULL),
v AS (SELECT *, count(*) FILTER (WHERE prev IS NULL OR time - prev > INTERVAL 30 MINUTE) OVER (PARTITION BY host ORDER BY time) AS visit FROM t),
p AS (SELECT DISTINCT host, visit, split_part(endpoint, '?', 1) AS page FROM v
      WHERE status = 200 AND split_part(endpoint, '?', 1) <> '' AND NOT regexp_matches(split_part(endpoint, '?', 1), '\\.(gif|jpg|png|ico|css|js)$', 'i')),
n AS (SELECT page, count(*) AS n FROM p GROUP BY page HAVING 1000 * count(*) >= (SELECT count(DISTINCT (host, visit)) FROM p)),
f AS (SELECT p.* FROM p JOIN n USING (page)),
b AS (SELECT a.page, b.page AS related_page, count(*) AS n_visits FROM f a JOIN f b ON a.host = b.host AND a.visit = b.visit AND a.page <> b.page GROUP BY ALL),
s AS (SELECT b.*, n_visits / (x.n + y.n - n_visits) AS similarity FROM b JOIN n x ON x.page = b.page JOIN n y ON y.page = related_page)
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page) AS INTEGER) AS rank, related_page, n_visits, similarity
FROM s QUALIFY rank <= 5"""
