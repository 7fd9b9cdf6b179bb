-- DuckDB views of the landed export lines: latest landing per line, validity, parsed events
-- and the five typed event tables.  A list of CTEs, to follow a WITH.
latest_lines AS (
    SELECT export_file, line_no, landed_at, line
    FROM (
        SELECT *, row_number() OVER (PARTITION BY export_file, line_no ORDER BY landed_at DESC) AS rn
        FROM export_lines
    )
    WHERE rn = 1
),
classified AS (
    SELECT
        export_file, line_no, landed_at, line,
        CASE
            WHEN NOT coalesce(try(json_valid(line)), false) OR try(json_type(line)) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN try(json_type(line, '$.event')) IS DISTINCT FROM 'VARCHAR' THEN 'no_event'
            WHEN try(json_type(line, '$.properties')) IS DISTINCT FROM 'OBJECT' THEN 'no_properties'
            WHEN try(json_type(line, '$.properties.time')) NOT IN ('UBIGINT', 'BIGINT')
                 OR try(json_type(line, '$.properties.time')) IS NULL THEN 'no_time'
        END AS reason
    FROM latest_lines
),
parsed AS (
    SELECT
        export_file, line_no, landed_at, line,
        json_extract_string(line, '$.event') AS event,
        CAST(json_extract(line, '$.properties.time') AS BIGINT) AS time,
        DATE '1970-01-01' + CAST(floor(CAST(json_extract(line, '$.properties.time') AS BIGINT) / 86400) AS INTEGER) AS event_date,
        CASE WHEN json_type(line, '$.properties.distinct_id') = 'VARCHAR'
             THEN json_extract_string(line, '$.properties.distinct_id') END AS distinct_id,
        json_extract(line, '$.properties') AS props
    FROM classified
    WHERE reason IS NULL
),
parsed_events AS (
    SELECT export_file, line_no, landed_at, event, event_date, time, distinct_id,
        map_from_entries(list_transform(json_keys(props), lambda k: struct_pack(
            key := k,
            value := CASE json_type(props, '$."' || k || '"')
                WHEN 'VARCHAR' THEN json_extract_string(props, '$."' || k || '"')
                WHEN 'NULL' THEN NULL
                ELSE CAST(json_extract(props, '$."' || k || '"') AS VARCHAR) END))) AS properties
    FROM parsed
),
typed AS (
    SELECT
        export_file, line_no, event_date, distinct_id, event,
        json_extract_string(props, '$."Conversation ID"') AS conversationid,
        json_extract_string(props, '$."$app_version"') AS app_version,
        CASE WHEN json_type(props, '$."Conversation Index"') IN ('UBIGINT', 'BIGINT')
             THEN CAST(json_extract(props, '$."Conversation Index"') AS BIGINT)
             WHEN json_type(props, '$."Conversation Index"') = 'DOUBLE'
                  AND regexp_full_match(CAST(json_extract(props, '$."Conversation Index"') AS VARCHAR), '-?[0-9]+\.0+')
             THEN CAST(CAST(json_extract(props, '$."Conversation Index"') AS DOUBLE) AS BIGINT) END AS conversationindex,
        json_extract_string(props, '$."Conversation Started at"') AS started_text,
        json_extract_string(props, '$."Date: Local Time"') AS local_time_text,
        json_extract_string(props, '$."Value"') AS value,
        json_extract_string(props, '$."Frequency"') AS frequency,
        json_extract_string(props, '$."Price"') AS price,
        json_extract_string(props, '$."Currency"') AS currency,
        CASE WHEN json_type(props, '$."Paths Completed"') = 'ARRAY'
             THEN json_extract_string(props, '$."Paths Completed"[*]') END AS paths
    FROM parsed
    WHERE event IN ('Company First Start', 'Conversation Started', 'Conversation Completed',
                    'A/B - Onboard - Voice', 'Subscription Confirmed')
),
first_starts AS (
    SELECT export_file, line_no, event_date, distinct_id,
           local_time_text AS datelocaltimecomfirsta, app_version AS app_versioncomfirsta
    FROM typed WHERE event = 'Company First Start'
),
starts AS (
    SELECT export_file, line_no, event_date, distinct_id, conversationid,
           app_version AS app_versionconsta, conversationindex AS conversationindexconsta,
           started_text AS conversationstartedatconsta
    FROM typed WHERE event = 'Conversation Started'
),
completions AS (
    SELECT export_file, line_no, event_date, distinct_id, conversationid, paths AS pathscompletedconcom
    FROM typed WHERE event = 'Conversation Completed'
),
ab_voice AS (
    SELECT export_file, line_no, event_date, distinct_id, conversationid,
           conversationindex AS conversationindexabonbvoi, value AS valueabonbvoi
    FROM typed WHERE event = 'A/B - Onboard - Voice'
),
subscriptions AS (
    SELECT export_file, line_no, event_date, distinct_id, conversationid,
           frequency AS frequencysubcon, price AS pricesubcon, currency AS currencysubcon
    FROM typed WHERE event = 'Subscription Confirmed'
)
