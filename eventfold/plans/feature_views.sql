-- DuckDB views of the feature table, to follow the event views.  Placeholders:
--   {group}     the per-user grouping keys: 'event_date, distinct_id' (daily) or 'distinct_id' (history)
--   {same_day}  'AND a.event_date = b.event_date' (daily) or '' (history), with a/b the joined aliases
--   {day_col}   'f.event_date AS event_date,' (daily) or '' (history)
--   {path_cols} one 0/1 column per template label
--   {p}         a prefix for the view names, so that two scopes can share one statement
{p}starts_t AS (
    SELECT *,
        CASE WHEN regexp_full_match(conversationstartedatconsta, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
              AND TRY_CAST(string_split_regex(conversationstartedatconsta, '[-T:]')[4] AS INTEGER) <= 23
              AND TRY_CAST(string_split_regex(conversationstartedatconsta, '[-T:]')[5] AS INTEGER) <= 59
              AND TRY_CAST(string_split_regex(conversationstartedatconsta, '[-T:]')[6] AS INTEGER) <= 59
             THEN try(make_timestamp(
                 TRY_CAST(string_split_regex(conversationstartedatconsta, '[-T:]')[1] AS BIGINT),
                 TRY_CAST(string_split_regex(conversationstartedatconsta, '[-T:]')[2] AS BIGINT),
                 TRY_CAST(string_split_regex(conversationstartedatconsta, '[-T:]')[3] AS BIGINT),
                 TRY_CAST(string_split_regex(conversationstartedatconsta, '[-T:]')[4] AS BIGINT),
                 TRY_CAST(string_split_regex(conversationstartedatconsta, '[-T:]')[5] AS BIGINT),
                 TRY_CAST(string_split_regex(conversationstartedatconsta, '[-T:]')[6] AS DOUBLE)))
        END AS started_at
    FROM starts
),
{p}first_starts_t AS (
    SELECT *,
        CASE WHEN regexp_full_match(datelocaltimecomfirsta, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
              AND TRY_CAST(string_split_regex(datelocaltimecomfirsta, '[-T:]')[4] AS INTEGER) <= 23
              AND TRY_CAST(string_split_regex(datelocaltimecomfirsta, '[-T:]')[5] AS INTEGER) <= 59
              AND TRY_CAST(string_split_regex(datelocaltimecomfirsta, '[-T:]')[6] AS INTEGER) <= 59
             THEN try(make_timestamp(
                 TRY_CAST(string_split_regex(datelocaltimecomfirsta, '[-T:]')[1] AS BIGINT),
                 TRY_CAST(string_split_regex(datelocaltimecomfirsta, '[-T:]')[2] AS BIGINT),
                 TRY_CAST(string_split_regex(datelocaltimecomfirsta, '[-T:]')[3] AS BIGINT),
                 TRY_CAST(string_split_regex(datelocaltimecomfirsta, '[-T:]')[4] AS BIGINT),
                 TRY_CAST(string_split_regex(datelocaltimecomfirsta, '[-T:]')[5] AS BIGINT),
                 TRY_CAST(string_split_regex(datelocaltimecomfirsta, '[-T:]')[6] AS DOUBLE)))
        END AS installed_at
    FROM first_starts
),
{p}gaps AS (
    SELECT export_file, line_no, event_date, distinct_id, conversationid, started_at,
        CASE WHEN row_number() OVER w = 1 THEN 0
             ELSE date_diff('second', lag(started_at) OVER w, started_at) END AS interval_since_last_s
    FROM {p}starts_t
    WINDOW w AS (
        PARTITION BY {group}, CASE WHEN distinct_id IS NULL THEN export_file || ':' || CAST(line_no AS VARCHAR) END
        ORDER BY started_at ASC NULLS LAST, conversationid ASC NULLS LAST, export_file, line_no)
),
{p}user_counts AS (
    SELECT {group}, count(DISTINCT conversationid) AS num_convo
    FROM starts WHERE distinct_id IS NOT NULL GROUP BY {group}
),
{p}joined AS (
    SELECT {day_col} f.distinct_id AS distinct_id, s.conversationid, s.app_versionconsta, s.conversationindexconsta,
           s.started_at, f.installed_at, c.pathscompletedconcom, a.valueabonbvoi, b.frequencysubcon
    FROM {p}first_starts_t f
    JOIN {p}starts_t s ON f.distinct_id IS NOT DISTINCT FROM s.distinct_id {same_day_fs}
    LEFT JOIN completions c ON c.distinct_id IS NOT DISTINCT FROM f.distinct_id
        AND c.conversationid IS NOT DISTINCT FROM s.conversationid {same_day_fc}
    LEFT JOIN ab_voice a ON a.distinct_id IS NOT DISTINCT FROM f.distinct_id
        AND a.conversationid IS NOT DISTINCT FROM s.conversationid {same_day_fa}
    LEFT JOIN subscriptions b ON b.distinct_id IS NOT DISTINCT FROM f.distinct_id
        AND b.conversationid IS NOT DISTINCT FROM s.conversationid {same_day_fb}
    WHERE f.datelocaltimecomfirsta IS NOT NULL AND s.conversationstartedatconsta IS NOT NULL
      AND b.frequencysubcon IS DISTINCT FROM 'monthly'
),
{p}feature_rows AS (
    SELECT {day_col_j} j.distinct_id, j.conversationid, j.app_versionconsta, j.conversationindexconsta,
        CAST(j.started_at AS TIMESTAMP) AS conversationstartedatconsta,
        CASE j.valueabonbvoi WHEN 'With Voice' THEN '1' WHEN 'No Voice' THEN '2' ELSE j.valueabonbvoi END AS valueabonbvoi,
        CAST(j.installed_at AS TIMESTAMP) AS datelocaltimecomfirsta,
        j.frequencysubcon,
        {path_cols},
        CAST(floor(date_diff('second', j.installed_at, j.started_at) / 3600.0) AS BIGINT) AS hours_since_start,
        CAST(n.num_convo AS BIGINT) AS num_convo,
        CAST(floor(g.interval_since_last_s / 3600.0) AS BIGINT) AS hours_since_last
    FROM {p}joined j
    LEFT JOIN {p}gaps g ON g.distinct_id IS NOT DISTINCT FROM j.distinct_id
        AND g.conversationid IS NOT DISTINCT FROM j.conversationid {same_day_jg}
    LEFT JOIN {p}user_counts n ON n.distinct_id = j.distinct_id {same_day_jn}
)
