"""Reference SQL for the jobs whose result plain SQL can state exactly.

Each constant is a query over the input tables registered as views under
their own names (source_left, source_right, source_arrivals, pipeline_config,
registered_functions).  The tests run them in DuckDB and compare the rows with
the Spark jobs'.
"""

# -- feeds ------------------------------------------------------------------

TABLE_SCAN = "SELECT col1, col2, tag, note, loaded_at FROM source_left"

MULTI_SOURCE = """
SELECT 'df1' AS alias, 'main.landing.source_left' AS fully_qualified_name, count(*)::BIGINT AS row_count FROM source_left
UNION ALL
SELECT 'df2', 'main.landing.source_right', count(*)::BIGINT FROM source_right
UNION ALL
SELECT 'df', 'main.landing.source_arrivals', count(*)::BIGINT FROM source_arrivals
"""

LITERAL_COLUMN = "SELECT col1, col2, flag, note, 'batch_2026' AS load_label FROM source_right"

PASSTHROUGH = "SELECT col1, col2, note, event_time, arrival_time, source_file FROM source_arrivals"

TAGGED_UNION = """
SELECT col1, col2, tag, note, loaded_at, 'left' AS foo_column, NULL::BOOLEAN AS flag, NULL::VARCHAR AS bar_column
FROM source_left
UNION ALL
SELECT col1, col2::BIGINT, NULL, note, NULL, NULL, flag, 'right' FROM source_right
"""

NWAY_TAGGED_UNION = """
SELECT col1, col2, tag, note, loaded_at, NULL::BOOLEAN AS flag, NULL::TIMESTAMPTZ AS event_time,
       NULL::TIMESTAMPTZ AS arrival_time, NULL::VARCHAR AS source_file, 'left' AS origin
FROM source_left
UNION ALL
SELECT col1, col2::BIGINT, NULL, note, NULL, flag, NULL, NULL, NULL, 'right' FROM source_right
UNION ALL
SELECT col1, col2, NULL, note, NULL, NULL, event_time, arrival_time, source_file, 'arrivals' FROM source_arrivals
"""

KEY_COUNTS = "SELECT col1, count(*)::BIGINT AS count FROM source_left GROUP BY col1"

COMPOSITE_KEY_COUNTS = "SELECT col1, col2, count(*)::BIGINT AS count FROM source_arrivals GROUP BY col1, col2"

GLOBAL_ROW_COUNT = "SELECT count(*)::BIGINT AS count FROM source_arrivals"

CUSTOM_TRANSFORM = """
SELECT col1, col2, tag, note, loaded_at FROM source_left
WHERE col1 IN (SELECT col1 FROM source_right WHERE col1 IS NOT NULL)
"""

ADD_CONSTANT_FUNCTION = """
SELECT col1, col2, note, event_time, arrival_time, source_file, 'run 2026-07' AS batch_label FROM source_arrivals
"""

UNION_DROP_KEY_COUNTS = """
WITH u AS (
  SELECT col1, col2, 'left' AS foo_column, NULL::VARCHAR AS bar_column FROM source_left
  UNION ALL
  SELECT col1, col2, NULL, 'right' FROM source_right)
SELECT col1, foo_column, bar_column, count(*)::BIGINT AS count FROM u WHERE col2 >= 0 GROUP BY ALL
"""

DUPLICATE_KEYS = "SELECT col1, count(*)::BIGINT AS count FROM source_left GROUP BY col1 HAVING count(*) > 1"

TOP_REPEATED_KEYS = """
WITH c AS (SELECT col1, count(*) AS n FROM source_left WHERE col1 IS NOT NULL GROUP BY col1),
     t AS (SELECT col1, n FROM c ORDER BY n DESC, col1 LIMIT 20)
SELECT (row_number() OVER (ORDER BY n DESC, col1))::INT AS rank, col1, n::BIGINT AS count,
       n / (SELECT count(*) FROM source_left)::DOUBLE AS share
FROM t
"""

# -- rules --------------------------------------------------------------------

EXPECT_WARN = """
SELECT 'col2 non-negative' AS rule_name, 'expect' AS action,
       count(*) FILTER (WHERE col2 >= 0)::BIGINT AS passed,
       count(*) FILTER (WHERE NOT coalesce(col2 >= 0, false))::BIGINT AS failed
FROM source_left
"""

EXPECT_DROP = "SELECT col1, col2, tag, note, loaded_at FROM source_left WHERE col2 >= 0"

EXPECT_FAIL = "SELECT col1, col2, note, event_time, arrival_time, source_file FROM source_arrivals"

LEFT_CLEAN = """
SELECT col1, col2, tag, note, loaded_at FROM source_left
WHERE col2 IS NOT NULL AND lower(trim(tag)) IN ('web', 'store', 'partner', 'api', 'batch')
"""

RULE_REPORT = """
WITH f AS (
  SELECT coalesce(note IS NULL OR length(note) < 4000, false) AS r0,
         coalesce(col2 IS NOT NULL, false) AS r1,
         coalesce(lower(trim(tag)) IN ('web', 'store', 'partner', 'api', 'batch'), false) AS r2,
         coalesce(col2 >= 0, false) AS r3
  FROM source_left)
SELECT 'main.silver.left_clean' AS dataset, 0 AS position, 'note not too long' AS rule_name, 'expect' AS action,
       count(*) FILTER (WHERE r0)::BIGINT AS passed, count(*) FILTER (WHERE NOT r0)::BIGINT AS failed FROM f
UNION ALL
SELECT 'main.silver.left_clean', 1, 'col2 present', 'expect_or_drop',
       count(*) FILTER (WHERE r1), count(*) FILTER (WHERE NOT r1) FROM f
UNION ALL
SELECT 'main.silver.left_clean', 2, 'known tag', 'expect_or_drop',
       count(*) FILTER (WHERE r2), count(*) FILTER (WHERE NOT r2) FROM f
UNION ALL
SELECT 'main.silver.left_clean', 3, 'col2 non-negative', 'expect',
       count(*) FILTER (WHERE r3), count(*) FILTER (WHERE NOT r3) FROM f
"""

RULE_FLAGS = """
SELECT col1, col2, tag, note, loaded_at,
       coalesce(note IS NULL OR length(note) < 4000, false) AS ok_note_length,
       coalesce(col2 IS NOT NULL, false) AS ok_col2_present,
       coalesce(lower(trim(tag)) IN ('web', 'store', 'partner', 'api', 'batch'), false) AS ok_known_tag,
       coalesce(col2 >= 0, false) AS ok_col2_nonnegative
FROM source_left
"""

QUARANTINE_DROPPED_ROWS = """
WITH b AS (
  SELECT col1, col2, tag, note, loaded_at,
         list_filter([CASE WHEN NOT coalesce(col2 IS NOT NULL, false) THEN 'col2 present' END,
                      CASE WHEN NOT coalesce(lower(trim(tag)) IN ('web', 'store', 'partner', 'api', 'batch'), false)
                           THEN 'known tag' END], lambda x: x IS NOT NULL) AS broken_rules
  FROM source_left)
SELECT * FROM b WHERE len(broken_rules) > 0
"""

UNIQUE_KEY_CHECK = """
WITH c AS (SELECT col1, count(*) AS n FROM source_right GROUP BY col1)
SELECT count(*)::BIGINT AS distinct_keys, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM c
"""

# -- targets ----------------------------------------------------------------

TEMP_VIEW_TARGET = "SELECT col1, col2, flag, note FROM source_right WHERE col2 IS NOT NULL"

MATERIALIZED_VIEW_TARGET = "SELECT col1, col2, tag, note, loaded_at FROM source_left WHERE col2 IS NOT NULL"

TABLE_TARGET = "SELECT col1, col2, flag, note FROM source_right WHERE col2 > 0"

DECLARED_SCHEMA = "SELECT note, col1, col2::BIGINT AS col2, flag FROM source_right"

DECLARED_NOT_NULL = """
SELECT count(*) FILTER (WHERE col1 IS NULL)::BIGINT AS null_keys, count(*) FILTER (WHERE col1 IS NULL) = 0 AS published
FROM source_left
"""

DATASET_COMMENTS = """
SELECT * FROM (VALUES ('table', 'main.silver.left_doc', 'cleaned left feed'),
                      ('column', 'col1', 'business key'),
                      ('column', 'col2', 'amount'),
                      ('column', 'tag', NULL),
                      ('column', 'note', 'free text, may be long'),
                      ('column', 'loaded_at', NULL)) AS t(level, name, comment)
"""

SEED_SOURCE_TABLES = "SELECT col1, col2, flag, note FROM source_right"

FAILED_STEP_KEEPS_PREVIOUS = "SELECT col1, col2, flag, note FROM source_right"

# -- config -----------------------------------------------------------------

_STEPS = """
steps AS (
  SELECT pipeline_id, (i - 1)::INT AS step_index, steps[i] AS step, steps AS all_steps
  FROM pipeline_config, LATERAL (SELECT unnest(generate_series(1, len(steps))) AS i)
  WHERE steps IS NOT NULL AND len(steps) > 0)
"""

CONFIG_STEPS = (
    "WITH "
    + _STEPS
    + """
SELECT pipeline_id, step_index,
       step.transformation.transformation_id AS transformation_id,
       step.transformation.kwargs AS kwargs,
       step.target.target_type AS target_type,
       step.target.fully_qualified_name AS target_name,
       coalesce(step.target.comment, '') AS comment,
       nullif(step.target.schema, '') AS schema,
       coalesce(len(step.sources), 0)::INT AS source_count,
       coalesce(len(step.target.expectations), 0)::INT AS rule_count
FROM steps
"""
)

CONFIG_SOURCES = (
    "WITH "
    + _STEPS
    + """
SELECT pipeline_id, step_index, (j - 1)::INT AS source_index,
       step.sources[j].fully_qualified_name AS fully_qualified_name,
       coalesce(step.sources[j].alias, 'df') AS alias
FROM steps, LATERAL (SELECT unnest(generate_series(1, len(step.sources))) AS j)
WHERE step.sources IS NOT NULL AND step.sources[j] IS NOT NULL
"""
)

CONFIG_RULES = (
    "WITH "
    + _STEPS
    + """
SELECT pipeline_id, step_index, (j - 1)::INT AS rule_index,
       step.target.fully_qualified_name AS target_name,
       step.target.expectations[j].expectation_type AS expectation_type,
       step.target.expectations[j].name AS rule_name,
       step.target.expectations[j].condition AS condition
FROM steps, LATERAL (SELECT unnest(generate_series(1, len(step.target.expectations))) AS j)
WHERE step.target.expectations IS NOT NULL
"""
)

CONFIG_REPEATED_IDS = """
SELECT pipeline_id, count(*)::BIGINT AS row_count,
       count(DISTINCT (pipeline_id, pipeline_name, pipeline_description, steps))::BIGINT AS distinct_rows
FROM pipeline_config WHERE pipeline_id IS NOT NULL GROUP BY pipeline_id HAVING count(*) > 1
"""

CONFIG_UNKNOWN_FUNCTIONS = (
    "WITH "
    + _STEPS
    + """
SELECT DISTINCT pipeline_id, step_index, step.transformation.transformation_id AS transformation_id
FROM steps
WHERE step.transformation.transformation_id IS NULL
   OR step.transformation.transformation_id NOT IN (SELECT transformation_id FROM registered_functions)
"""
)

CONFIG_MISSING_SOURCES = (
    "WITH "
    + _STEPS
    + """,
srcs AS (
  SELECT pipeline_id, step_index, all_steps, unnest(step.sources) AS src FROM steps WHERE step.sources IS NOT NULL)
SELECT DISTINCT pipeline_id, step_index, src.fully_qualified_name AS fully_qualified_name
FROM srcs
WHERE src.fully_qualified_name IS NULL
   OR NOT (lower(src.fully_qualified_name) IN ('main.landing.source_left', 'main.landing.source_right',
                                              'main.landing.source_arrivals')
           OR list_contains(list_transform(all_steps, lambda s: lower(s.target.fully_qualified_name)),
                            lower(src.fully_qualified_name)))
"""
)

CONFIG_TARGET_CONFLICTS = (
    "WITH "
    + _STEPS
    + """
SELECT lower(step.target.fully_qualified_name) AS target_name,
       count(DISTINCT pipeline_id)::BIGINT AS pipeline_count,
       count(DISTINCT (pipeline_id, step_index)) FILTER (WHERE pipeline_id IS NOT NULL)::BIGINT AS step_count
FROM steps WHERE step.target.fully_qualified_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT pipeline_id) >= 2
"""
)

_EDGES = """
single AS (
  SELECT pipeline_id FROM pipeline_config WHERE pipeline_id IS NOT NULL GROUP BY pipeline_id HAVING count(*) = 1),
usteps AS (
  SELECT s.* FROM steps s JOIN single USING (pipeline_id)),
reads AS (
  SELECT pipeline_id, step_index, lower(unnest(list_transform(step.sources, lambda x: x.fully_qualified_name))) AS src
  FROM usteps WHERE step.sources IS NOT NULL),
edges AS (
  SELECT DISTINCT p.pipeline_id, p.step_index AS from_step, r.step_index AS to_step
  FROM usteps p JOIN reads r
    ON p.pipeline_id = r.pipeline_id AND lower(p.step.target.fully_qualified_name) = r.src)
"""

CONFIG_DEPENDENCY_EDGES = "WITH " + _STEPS + "," + _EDGES + "SELECT * FROM edges"

CONFIG_CYCLES = (
    "WITH RECURSIVE "
    + _STEPS
    + ","
    + _EDGES
    + """,
reach(pipeline_id, start_step, step) AS (
  SELECT pipeline_id, from_step, to_step FROM edges
  UNION
  SELECT r.pipeline_id, r.start_step, e.to_step
  FROM reach r JOIN edges e ON r.pipeline_id = e.pipeline_id AND r.step = e.from_step)
SELECT DISTINCT pipeline_id, start_step AS step_index FROM reach WHERE start_step = step
"""
)

CONFIG_TARGET_LINEAGE = (
    "WITH RECURSIVE "
    + _STEPS
    + ","
    + _EDGES
    + """,
up(pipeline_id, step, anc) AS (
  SELECT pipeline_id, step_index, step_index FROM usteps
  UNION
  SELECT u.pipeline_id, u.step, e.from_step
  FROM up u JOIN edges e ON u.pipeline_id = e.pipeline_id AND u.anc = e.to_step),
targets AS (
  SELECT pipeline_id, lower(step.target.fully_qualified_name) AS t FROM usteps
  WHERE step.target.fully_qualified_name IS NOT NULL),
bases AS (
  SELECT r.pipeline_id, r.step_index, r.src FROM reads r
  WHERE r.src IS NOT NULL AND NOT EXISTS (SELECT 1 FROM targets t WHERE t.pipeline_id = r.pipeline_id AND t.t = r.src))
SELECT DISTINCT s.pipeline_id, lower(s.step.target.fully_qualified_name) AS target_name, b.src AS base_name
FROM usteps s
JOIN up u ON u.pipeline_id = s.pipeline_id AND u.step = s.step_index
JOIN bases b ON b.pipeline_id = u.pipeline_id AND b.step_index = u.anc
WHERE s.step.target.fully_qualified_name IS NOT NULL
"""
)

STREAM_ARRIVALS_TO_TABLE = "SELECT * FROM source_arrivals WHERE col1 IS NOT NULL"

STREAM_GUARDED_APPEND = "SELECT * FROM source_arrivals WHERE col2 IS NOT NULL"

STREAM_DECLARED_SCHEMA = """
SELECT event_time, col1, col2::DECIMAL(20,0) AS col2, note, source_file, arrival_time FROM source_arrivals
"""

STREAM_QUARANTINE = """
SELECT *, list_filter([CASE WHEN col1 IS NULL THEN 'key present' END, CASE WHEN col2 IS NULL THEN 'value present' END],
                      lambda x: x IS NOT NULL) AS broken_rules
FROM source_arrivals WHERE col1 IS NULL OR col2 IS NULL
"""

STREAM_KEY_COUNTS = "SELECT col1, count(*)::BIGINT AS count FROM source_arrivals GROUP BY col1"

STREAM_RULE_METRICS = """
WITH flags AS (
  SELECT col1 IS NOT NULL AS key_present, coalesce(arrival_time <= event_time + INTERVAL 1 DAY, false) AS not_late
  FROM source_arrivals)
SELECT 0 AS position, 'key present' AS rule_name, 'expect_or_drop' AS action,
       count(*) FILTER (WHERE key_present) AS passed, count(*) FILTER (WHERE NOT key_present) AS failed FROM flags
UNION ALL
SELECT 1, 'not late', 'expect', count(*) FILTER (WHERE not_late), count(*) FILTER (WHERE NOT not_late) FROM flags
"""

STREAM_HOURLY_TOTALS = """
WITH records AS (SELECT DISTINCT col1, col2, note, event_time FROM source_arrivals)
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS event_hour, count(*) AS record_count,
       count(DISTINCT col1) AS key_count, sum(col2)::DECIMAL(38,0) AS total_col2
FROM records GROUP BY 1
"""

RELEASE_QUARANTINED_ROWS = """
SELECT * FROM source_left
WHERE col2 IS NOT NULL AND (tag IS NULL OR lower(trim(tag, ' ')) IN ('web','store','partner','api','batch'))
"""

REMOVE_OLD_VERSIONS = "SELECT * FROM source_left WHERE col2 >= 0"

ARRIVALS_HISTORY = """
WITH events AS (
  SELECT * FROM source_arrivals WHERE col1 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY col1, event_time
                             ORDER BY arrival_time DESC, col2 DESC NULLS LAST, note DESC NULLS LAST) = 1),
marked AS (
  SELECT *, lag(1) OVER w IS NULL OR col2 IS DISTINCT FROM lag(col2) OVER w OR note IS DISTINCT FROM lag(note) OVER w AS begins
  FROM events WINDOW w AS (PARTITION BY col1 ORDER BY event_time)),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY col1 ORDER BY event_time) AS version FROM marked),
versions AS (
  SELECT col1, version, min(event_time) AS valid_from, any_value(col2) AS col2, any_value(note) AS note, count(*) AS event_count
  FROM numbered GROUP BY col1, version)
SELECT col1, valid_from, lead(valid_from) OVER (PARTITION BY col1 ORDER BY valid_from) AS valid_to, col2, note, event_count
FROM versions
"""

LATE_ARRIVALS_BY_HOUR = """
SELECT time_bucket(INTERVAL 1 HOUR, arrival_time) AS arrival_hour, count(*) AS arrived_rows,
       count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(event_time) > 86400000000) AS late_rows,
       max(epoch_us(arrival_time) - epoch_us(event_time)) / 1000000 AS longest_delay_seconds
FROM source_arrivals GROUP BY 1
"""

DAILY_CHANNEL_TOTALS = """
WITH rows AS (SELECT DISTINCT * FROM source_left)
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date, lower(trim(tag, ' ')) AS channel, count(*) AS row_count,
       count(DISTINCT col1) AS key_count, sum(col2)::DECIMAL(38,0) AS total_col2
FROM rows
WHERE col1 IS NOT NULL AND col2 IS NOT NULL AND lower(trim(tag, ' ')) IN ('web','store','partner','api','batch')
GROUP BY 1, 2
"""

FAILED_RUN_SPELLS = """
WITH runs AS (
  SELECT pipeline_id, run_id, min(started_at) AS started_at, bool_or(step_status = 'failed') AS run_failed
  FROM rule_history GROUP BY ALL),
placed AS (
  SELECT *, lead(started_at) OVER w AS next_start, count(*) FILTER (WHERE NOT run_failed) OVER w AS spell
  FROM runs WINDOW w AS (PARTITION BY pipeline_id ORDER BY started_at, run_id)),
broken AS (
  SELECT DISTINCT pipeline_id, spell, rule_name FROM rule_history JOIN placed USING (pipeline_id, run_id)
  WHERE run_failed AND step_status = 'failed' AND action = 'expect_or_fail' AND failed > 0 AND rule_name IS NOT NULL),
names AS (SELECT pipeline_id, spell, list(rule_name ORDER BY rule_name) AS broken_rules FROM broken GROUP BY ALL)
SELECT pipeline_id, arg_min(run_id, (started_at, run_id)) AS first_run_id, min(started_at) AS failed_from,
       first(next_start ORDER BY started_at DESC, run_id DESC) AS recovered_at, count(*) AS failed_runs,
       coalesce(any_value(broken_rules), []) AS broken_rules
FROM placed LEFT JOIN names USING (pipeline_id, spell) WHERE run_failed GROUP BY pipeline_id, spell
"""

PIPELINE_RULE_TRENDS = """
WITH by_pipeline AS (
  SELECT rule_name, date_trunc('month', started_at AT TIME ZONE 'UTC')::DATE AS month, pipeline_id,
         sum(passed + failed) AS checked, sum(failed) AS failed
  FROM (SELECT DISTINCT * FROM rule_history) WHERE passed IS NOT NULL AND failed IS NOT NULL
  GROUP BY ALL HAVING sum(passed + failed) > 0)
SELECT rule_name, month, count(*) AS pipeline_count, sum(checked) AS checked_rows, sum(failed) AS failed_rows,
       sum(failed) / sum(checked) AS failed_share, min(failed / checked) AS lowest_share, max(failed / checked) AS highest_share
FROM by_pipeline GROUP BY rule_name, month
"""
