"""DuckDB SQL stating what the landing queries return, for independent checks.

Each constant is a complete query over views named after the landing tables
(number_lines, pair_lines, source_objects, gen_specs).  They restate the
parsing rules in another engine's dialect; the primality, sampling and
generation queries have no entry because SQL cannot state them exactly.
"""

# Distinct lines of each table, and the two parsing rules, as common CTEs.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

PAIR_CTES = f"""
plines AS (SELECT file_id, line_no, any_value(line) AS line FROM pair_lines GROUP BY file_id, line_no),
pfields AS (SELECT file_id, line_no, line, string_split(line, ' ') AS f FROM plines),
ptokens AS (
  SELECT file_id, line_no, line,
         trim(f[1], {_WS}) AS kt,
         CASE WHEN len(f) >= 2 THEN trim(f[2], {_WS}) END AS vt
  FROM pfields),
pparsed AS (
  SELECT file_id, line_no, line,
         CASE WHEN regexp_full_match(kt, '[+-]?[0-9]+(_[0-9]+)*') THEN TRY_CAST(replace(kt, '_', '') AS BIGINT) END AS k,
         CASE WHEN regexp_full_match(vt, '[+-]?[0-9]+(_[0-9]+)*') THEN TRY_CAST(replace(vt, '_', '') AS BIGINT) END AS v
  FROM ptokens),
pairs AS (SELECT file_id, line_no, k AS key, v AS value FROM pparsed WHERE k IS NOT NULL AND v IS NOT NULL),
pbad AS (SELECT file_id, line_no, line FROM pparsed WHERE k IS NULL OR v IS NULL)
"""

NUMBER_CTES = """
nlines AS (SELECT file_id, line_no, any_value(line) AS line FROM number_lines GROUP BY file_id, line_no),
nparsed AS (
  SELECT file_id, line_no, line,
         CASE WHEN regexp_full_match(line, '[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS n
  FROM nlines)
"""

SUM_COUNT_BY_KEY = f"""WITH {PAIR_CTES}
SELECT key, CAST(sum(value) AS DECIMAL(38,0)) AS total, count(*) AS cnt FROM pairs GROUP BY key"""

SUM_COUNT_BY_KEY_PER_FILE = f"""WITH {PAIR_CTES}
SELECT file_id, key, CAST(sum(value) AS DECIMAL(38,0)) AS total, count(*) AS cnt FROM pairs GROUP BY file_id, key"""

GROUP_VALUES_BY_KEY = f"""WITH {PAIR_CTES}
SELECT key, list(value ORDER BY value) AS vals FROM pairs GROUP BY key"""

MEANS_BY_KEY = f"""WITH {PAIR_CTES}
SELECT key, CAST(sum(value) AS DOUBLE) / count(*) AS mean FROM pairs GROUP BY key"""

ROUNDED_MEANS_BY_KEY = f"""WITH {PAIR_CTES}
SELECT key, CAST(printf('%.2f', CAST(sum(value) AS DOUBLE) / count(*)) AS DOUBLE) AS mean FROM pairs GROUP BY key"""

VALUE_COUNTS_BY_KEY = f"""WITH {PAIR_CTES}
SELECT key, value, count(*) AS cnt FROM pairs GROUP BY key, value"""

VALUE_QUARTILES_BY_KEY = f"""WITH {PAIR_CTES},
ranked AS (SELECT key, value, count(*) OVER (PARTITION BY key) AS n,
                  row_number() OVER (PARTITION BY key ORDER BY value) AS place FROM pairs)
SELECT key, any_value(n) AS cnt, min(value) AS min_value, min(value) FILTER (4 * place >= n) AS q1,
       min(value) FILTER (2 * place >= n) AS median, min(value) FILTER (4 * place >= 3 * n) AS q3, max(value) AS max_value
FROM ranked GROUP BY key"""

SHUFFLED_RANGE_CHECK = f"""WITH {NUMBER_CTES},
sized AS (SELECT o.file_id, p.line_no, p.n, count(p.line_no) OVER (PARTITION BY o.file_id) AS l
          FROM source_objects o LEFT JOIN nparsed p ON p.file_id = o.file_id WHERE o.kind = 'numbers')
SELECT file_id, any_value(l) AS lines, any_value(l) - count(DISTINCT n) FILTER (n BETWEEN 1 AND l) AS missing,
       count(*) FILTER (n BETWEEN 1 AND l) - count(DISTINCT n) FILTER (n BETWEEN 1 AND l) AS repeated,
       count(*) FILTER (n = 0 OR n > l) AS outside,
       any_value(l) = count(DISTINCT n) FILTER (n BETWEEN 1 AND l) AS complete
FROM sized GROUP BY file_id"""

REUPLOAD_MEAN_CHANGES = f"""WITH {PAIR_CTES},
versions AS (SELECT file_id, lag(file_id) OVER (PARTITION BY bucket, object_key ORDER BY uploaded_at, file_id) AS prev
             FROM source_objects WHERE kind = 'pairs'),
means AS (SELECT file_id, key, CAST(sum(value) AS DOUBLE) / count(*) AS mean FROM pairs GROUP BY ALL),
both_keys AS (SELECT v.file_id, v.prev, m.key FROM versions v JOIN means m ON m.file_id IN (v.file_id, v.prev)
              WHERE v.prev IS NOT NULL GROUP BY ALL)
SELECT b.file_id, b.prev AS prev_file_id, b.key, o.mean AS old_mean, n.mean AS new_mean FROM both_keys b
LEFT JOIN means o ON o.file_id = b.prev AND o.key = b.key LEFT JOIN means n ON n.file_id = b.file_id AND n.key = b.key"""

DAILY_MEANS = f"""WITH {PAIR_CTES}
SELECT CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE) AS day, key, count(*) AS cnt, CAST(sum(value) AS DOUBLE) / count(*) AS mean
FROM pairs JOIN source_objects USING (file_id) GROUP BY ALL"""

KEY_SKEW_REPORT = f"""WITH {PAIR_CTES},
counts AS (SELECT file_id, key, count(*) AS cnt FROM pairs GROUP BY file_id, key),
ranked AS (SELECT *, sum(cnt) OVER (PARTITION BY file_id) AS valid_lines,
                  row_number() OVER (PARTITION BY file_id ORDER BY cnt DESC, key) AS place FROM counts)
SELECT o.file_id, CAST(coalesce(valid_lines, 0) AS BIGINT) AS valid_lines, key AS top_key,
       coalesce(cnt, 0) AS top_lines, cnt / valid_lines AS top_share
FROM source_objects o LEFT JOIN ranked r ON r.file_id = o.file_id AND place = 1 WHERE o.kind = 'pairs'"""

NUMBER_RANGE_REPORT = f"""WITH {NUMBER_CTES}
SELECT o.file_id, count(n) AS valid_lines, min(n) AS min_value, max(n) AS max_value,
       count(*) FILTER (n > 4294967296) AS above_2_32
FROM source_objects o LEFT JOIN nparsed p ON p.file_id = o.file_id WHERE o.kind = 'numbers' GROUP BY o.file_id"""

SUM_COUNT_MEAN_BY_KEY = f"""WITH {PAIR_CTES}
SELECT key, CAST(sum(value) AS DECIMAL(38,0)) AS total, count(*) AS cnt,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean
FROM pairs GROUP BY key"""

MERGED_SUM_COUNT_MEAN_BY_KEY = f"""WITH {PAIR_CTES}
SELECT key, CAST(sum(value) AS DECIMAL(38,0)) AS total, count(*) AS cnt,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean
FROM pairs WHERE file_id IN (SELECT file_id FROM source_objects WHERE kind = 'pairs') GROUP BY key"""

PARSE_PAIR_LINES = f"""WITH {PAIR_CTES}
SELECT file_id, line_no, key, value FROM pairs"""

INVALID_PAIR_LINES = f"""WITH {PAIR_CTES}
SELECT file_id, line_no, line FROM pbad"""

NORMALIZE_PAIR_LINES = f"""WITH {PAIR_CTES}
SELECT file_id, line_no, concat(CAST(key AS VARCHAR), ' ', CAST(value AS VARCHAR)) AS line FROM pairs"""

REWRITE_PAIRS = f"""WITH {PAIR_CTES}
SELECT concat(CAST(key AS VARCHAR), ' ', CAST(value AS VARCHAR)) AS line FROM pairs"""

SPLIT_PAIR_TOKENS = """WITH plines AS (SELECT file_id, line_no, any_value(line) AS line FROM pair_lines GROUP BY file_id, line_no),
pfields AS (SELECT file_id, line_no, string_split(line, ' ') AS f FROM plines)
SELECT file_id, line_no, CAST(generate_subscripts(f, 1) AS BIGINT) AS pos, unnest(f) AS token FROM pfields"""

PARSE_NUMBER_LINES = f"""WITH {NUMBER_CTES}
SELECT file_id, line_no, line, n FROM nparsed"""

INVALID_NUMBER_LINES = f"""WITH {NUMBER_CTES}
SELECT file_id, line_no, line FROM nparsed WHERE n IS NULL"""

NORMALIZE_NUMBER_LINES = f"""WITH {NUMBER_CTES}
SELECT file_id, line_no, CAST(n AS VARCHAR) AS line FROM nparsed WHERE n IS NOT NULL"""

COUNT_VALID_LINES = f"""WITH {NUMBER_CTES}, {PAIR_CTES}
SELECT 'numbers' AS kind, (SELECT count(*) FROM nparsed WHERE n IS NOT NULL) AS valid_lines
UNION ALL
SELECT 'pairs' AS kind, (SELECT count(*) FROM pairs) AS valid_lines"""

VALIDATION_REPORT_PER_FILE = f"""WITH {NUMBER_CTES}, {PAIR_CTES},
per_file AS (
  SELECT file_id, count(*) AS lines, count(n) AS valid_lines FROM nparsed GROUP BY file_id
  UNION ALL
  SELECT file_id, count(*) AS lines, count(k) FILTER (WHERE v IS NOT NULL) AS valid_lines FROM pparsed GROUP BY file_id),
rows_per_file AS (
  SELECT file_id, count(*) AS r FROM number_lines GROUP BY file_id
  UNION ALL
  SELECT file_id, count(*) AS r FROM pair_lines GROUP BY file_id)
SELECT o.file_id, o.kind,
       coalesce(p.lines, 0) AS lines,
       coalesce(p.valid_lines, 0) AS valid_lines,
       coalesce(p.lines, 0) - coalesce(p.valid_lines, 0) AS invalid_lines,
       coalesce(r.r, 0) - coalesce(p.lines, 0) AS extra_rows
FROM source_objects o LEFT JOIN per_file p USING (file_id) LEFT JOIN rows_per_file r USING (file_id)"""

HEAD_CHECK = """WITH heads AS (
  SELECT file_id, line_no, any_value(line) AS line, 'numbers' AS kind FROM number_lines WHERE line_no <= 10 GROUP BY file_id, line_no
  UNION ALL
  SELECT file_id, line_no, any_value(line) AS line, 'pairs' AS kind FROM pair_lines WHERE line_no <= 10 GROUP BY file_id, line_no)
SELECT h.file_id, o.kind, h.line_no, h.line
FROM heads h JOIN source_objects o ON o.file_id = h.file_id AND o.kind = h.kind
ORDER BY h.file_id, h.line_no"""

DEDUPE_LINE_ROWS = """SELECT 'numbers' AS kind, file_id, line_no, arg_min(line, loaded_at) AS line, min(loaded_at) AS loaded_at
FROM number_lines GROUP BY file_id, line_no
UNION ALL
SELECT 'pairs' AS kind, file_id, line_no, arg_min(line, loaded_at) AS line, min(loaded_at) AS loaded_at
FROM pair_lines GROUP BY file_id, line_no"""

VALID_GEN_SPECS = """SELECT spec_id,
  coalesce(key_dist IN ('uniform', 'normal')
    AND num_pairs >= 1
    AND key_min IS NOT NULL AND key_max IS NOT NULL AND value_min IS NOT NULL AND value_max IS NOT NULL
    AND key_min <= key_max AND value_min <= value_max
    AND (key_dist = 'uniform' OR (key_mean IS NOT NULL AND key_sd > 0)), false) AS valid
FROM gen_specs"""

_CURRENT = """current AS (
  SELECT bucket, object_key, file_id FROM (
    SELECT bucket, object_key, file_id,
           row_number() OVER (PARTITION BY bucket, object_key ORDER BY uploaded_at DESC, file_id DESC) AS rn
    FROM source_objects WHERE kind = '{kind}') WHERE rn = 1)"""

LATEST_OBJECT_MEANS = f"""WITH {PAIR_CTES}, {_CURRENT.format(kind='pairs')}
SELECT c.bucket, c.object_key, c.file_id, p.key, CAST(sum(p.value) AS DOUBLE) / count(*) AS mean
FROM current c JOIN pairs p USING (file_id) GROUP BY c.bucket, c.object_key, c.file_id, p.key"""

MEANS_PER_FILE = f"""WITH {PAIR_CTES}
SELECT file_id, key, CAST(sum(value) AS DOUBLE) / count(*) AS mean FROM pairs GROUP BY file_id, key"""

VALIDATION_COUNTS_PER_FILE = f"""WITH {NUMBER_CTES}, {PAIR_CTES}
SELECT file_id, 'numbers' AS kind, count(n) AS valid_lines, count(*) - count(n) AS invalid_lines FROM nparsed GROUP BY file_id
UNION ALL
SELECT file_id, 'pairs' AS kind, count(*) FILTER (WHERE k IS NOT NULL AND v IS NOT NULL) AS valid_lines,
       count(*) FILTER (WHERE k IS NULL OR v IS NULL) AS invalid_lines FROM pparsed GROUP BY file_id"""

SORTED_NUMBERS = f"""WITH {NUMBER_CTES}
SELECT row_number() OVER (ORDER BY n) AS pos, n FROM nparsed WHERE n IS NOT NULL"""

VALUE_OUTLIER_LINES = f"""WITH {PAIR_CTES}, quartiles AS ({VALUE_QUARTILES_BY_KEY})
SELECT file_id, line_no, key, value, q1, q3 FROM pairs JOIN quartiles USING (key)
WHERE 2 * CAST(value AS HUGEINT) < 5 * CAST(q1 AS HUGEINT) - 3 * CAST(q3 AS HUGEINT)
   OR 2 * CAST(value AS HUGEINT) > 5 * CAST(q3 AS HUGEINT) - 3 * CAST(q1 AS HUGEINT)"""

DUPLICATE_UPLOADS = """WITH lines AS (
  SELECT DISTINCT 'numbers' AS kind, file_id, line_no, line FROM number_lines
  UNION ALL SELECT DISTINCT 'pairs', file_id, line_no, line FROM pair_lines),
texts AS (SELECT kind, file_id, count(*) AS lines, list(line ORDER BY line_no) AS body FROM lines GROUP BY ALL)
SELECT file_id, lines, first_value(file_id) OVER (PARTITION BY kind, body ORDER BY uploaded_at, file_id) AS first_file_id
FROM texts JOIN source_objects USING (kind, file_id)"""
