"""DuckDB statements that state what the jobs return, used to cross-check them.

Each statement runs over views named after the source tables (``export_lines``,
``path_vocabulary``, ``run_requests``) and returns the job's columns.  The shared
views live in ``.sql`` files beside the code they check: the event views beside
the line parser, the feature views beside the feature plans.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent

# The template's path_* columns, as the feature table lists them (sorted by name).
TEMPLATE_PATH_COLUMNS = (
    "path_body_scan",
    "path_breath_pacing",
    "path_evening_review",
    "path_goal_ladder",
    "path_gratitude_notes",
    "path_kind_words",
    "path_mood_check",
    "path_n",
    "path_reframe",
    "path_sleep_prep",
    "path_values_compass",
    "path_worry_sorting",
)

DEFAULT_DAY = "2025-03-10"
RUN_ID = "20250311_060012"
SHIFT_DAYS = 134
SPAN = ("2025-02-01", "2025-04-30")
ANALYTIC = (
    "('Company First Start'), ('Conversation Started'), ('Conversation Completed'), "
    "('A/B - Onboard - Voice'), ('Subscription Confirmed')"
)

FEATURE_COLUMNS = (
    "distinct_id, conversationid, app_versionconsta, conversationindexconsta, conversationstartedatconsta, "
    "valueabonbvoi, datelocaltimecomfirsta, frequencysubcon, "
    + ", ".join(TEMPLATE_PATH_COLUMNS)
    + ", hours_since_start, num_convo, hours_since_last"
)


DEDUP_VIEW = """parsed_dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event, json_extract_string(props, '$."$insert_id"')
                                     ORDER BY landed_at, export_file, line_no) AS rn
        FROM parsed)
    WHERE json_extract_string(props, '$."$insert_id"') IS NULL OR rn = 1
),
"""


def _first(event: str, columns: str) -> str:
    """The first event of a name in each conversation, by time, file and line."""
    return f"""(SELECT distinct_id, conversationid, {columns}
        FROM (SELECT *, json_extract_string(props, '$."Conversation ID"') AS conversationid FROM parsed)
        WHERE event = '{event}'
        QUALIFY row_number() OVER (PARTITION BY distinct_id, conversationid ORDER BY time, export_file, line_no) = 1)"""


def _whole(key: str) -> str:
    """A property as an integer if it is written as one, with or without a zero fraction."""
    path = f"""'$."{key}"'"""
    return f"""CASE WHEN json_type(props, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND regexp_full_match(CAST(json_extract(props, {path}) AS VARCHAR), '-?[0-9]+(\\.0+)?')
        THEN CAST(CAST(json_extract(props, {path}) AS DOUBLE) AS BIGINT) END"""


_STARTED = """event_date, json_extract_string(props, '$."Conversation Started at"') AS started"""
CONVERSATION_OUTCOMES = f"""
SELECT distinct_id, conversationid, coalesce(s.event_date, c.event_date) AS event_date,
    CASE WHEN regexp_full_match(CASE WHEN s.event_date IS NULL THEN c.started ELSE s.started END,
                                '[0-9]{{4}}(-[0-9]{{1,2}}){{2}}T[0-9]{{1,2}}(:[0-9]{{1,2}}){{2}}')
         THEN TRY_CAST(CASE WHEN s.event_date IS NULL THEN c.started ELSE s.started END AS TIMESTAMP) END AS started_at,
    c.event_date IS NOT NULL AS completed, c.duration_s, c.emotion_before, c.emotion_after, c.paths, a.voice, b.frequency
FROM {_first("Conversation Started", _STARTED)} s
FULL JOIN {_first("Conversation Completed", f"""{_STARTED}, {_whole("Duration (s)")} AS duration_s,
        {_whole("Emotion Before Scaled")} AS emotion_before, {_whole("Emotion After Scaled")} AS emotion_after,
        CASE WHEN json_type(props, '$."Paths Completed"') = 'ARRAY'
             THEN json_extract_string(props, '$."Paths Completed"[*]') END AS paths""")} c USING (distinct_id, conversationid)
LEFT JOIN {_first("A/B - Onboard - Voice", """json_extract_string(props, '$."Value"') AS voice""")} a
    USING (distinct_id, conversationid)
LEFT JOIN {_first("Subscription Confirmed", """json_extract_string(props, '$."Frequency"') AS frequency""")} b
    USING (distinct_id, conversationid)
WHERE distinct_id IS NOT NULL AND conversationid IS NOT NULL"""

VOICE_EXPERIMENT_READOUT = """, arms AS (
    SELECT distinct_id, min(json_extract_string(props, '$."Value"')) AS arm, min(time) AS assigned
    FROM parsed
    WHERE event = 'A/B - Onboard - Voice' AND distinct_id IS NOT NULL
        AND json_extract_string(props, '$."Value"') IN ('With Voice', 'No Voice')
    GROUP BY distinct_id
    HAVING count(DISTINCT json_extract_string(props, '$."Value"')) = 1 AND floor(min(time) / 86400) <= DATE '2025-04-23' - DATE '1970-01-01'),
reached AS (
    SELECT outcome, arm, EXISTS (FROM parsed p WHERE p.event = o.event AND p.distinct_id = arms.distinct_id
                                 AND p.time >= assigned AND p.time < assigned + 604800) AS hit
    FROM arms, (VALUES ('completed', 'Conversation Completed'), ('subscribed', 'Subscription Confirmed')) o(outcome, event)),
rates AS (
    SELECT outcome, count(*) FILTER (arm = 'With Voice') AS voice_users, count(*) FILTER (arm = 'No Voice') AS no_voice_users,
        avg(CAST(hit AS INT)) FILTER (arm = 'With Voice') AS voice_rate, avg(CAST(hit AS INT)) FILTER (arm = 'No Voice') AS no_voice_rate
    FROM reached GROUP BY outcome),
margins AS (
    SELECT *, voice_rate - no_voice_rate AS difference,
        1.96 * sqrt(voice_rate * (1 - voice_rate) / voice_users + no_voice_rate * (1 - no_voice_rate) / no_voice_users) AS margin
    FROM rates)
SELECT * EXCLUDE (margin), difference - margin AS low, difference + margin AS high FROM margins"""


@cache
def event_views(deduplicated: bool = False) -> str:
    """The event views; ``deduplicated`` types the events after collapsing resends by insert id."""
    text = (_HERE / "sources" / "event_views.sql").read_text()
    if deduplicated:
        marker = "    FROM parsed\n    WHERE event IN ("
        assert text.count(marker) == 1
        text = text.replace("typed AS (", DEDUP_VIEW + "typed AS (").replace(marker, "    FROM parsed_dedup\n    WHERE event IN (")
    return text


def _path_cols(list_expr: str) -> str:
    names = f"list_transform(coalesce({list_expr}, ['N']), lambda l: 'path_' || replace(lower(l), ' ', '_'))"
    return ",\n        ".join(
        f"CAST(coalesce(list_contains({names}, '{c}'), false) AS INTEGER) AS {c}" for c in TEMPLATE_PATH_COLUMNS
    )


@cache
def feature_views(daily: bool, prefix: str = "") -> str:
    """The feature views for the daily scope (date in every key) or the whole history."""
    text = (_HERE / "plans" / "feature_views.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    same = {
        "same_day_fs": "AND f.event_date = s.event_date",
        "same_day_fc": "AND c.event_date = f.event_date",
        "same_day_fa": "AND a.event_date = f.event_date",
        "same_day_fb": "AND b.event_date = f.event_date",
        "same_day_jg": "AND g.event_date = j.event_date",
        "same_day_jn": "AND n.event_date = j.event_date",
    }
    return body.format(
        group="event_date, distinct_id" if daily else "distinct_id",
        day_col="f.event_date AS event_date," if daily else "",
        day_col_j="j.event_date AS event_date," if daily else "",
        path_cols=_path_cols("j.pathscompletedconcom"),
        p=prefix,
        **{k: (v if daily else "") for k, v in same.items()},
    )


def with_views(select: str, features: str | None = None, deduplicated: bool = False) -> str:
    """A full statement: the event views, optionally the feature views, then ``select``.

    ``features`` is 'daily', 'history' or 'both' (then named d_* and h_*).  A
    ``select`` that starts with a comma adds its own views before its query.
    """
    views = event_views(deduplicated)
    if features == "both":
        views += ",\n" + feature_views(True, "d_") + ",\n" + feature_views(False, "h_")
    elif features is not None:
        views += ",\n" + feature_views(features == "daily")
    return f"WITH {views}\n{select.lstrip()}"


def _parse_time(col: str) -> str:
    """The local-time parse rule as a DuckDB expression over a text column."""
    part = f"string_split_regex({col}, '[-T:]')"
    shape = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}'"
    ints = ", ".join(f"TRY_CAST({part}[{i}] AS BIGINT)" for i in range(1, 6))
    return (
        f"CASE WHEN regexp_full_match({col}, {shape}) AND TRY_CAST({part}[4] AS INTEGER) <= 23 "
        f"AND TRY_CAST({part}[5] AS INTEGER) <= 59 AND TRY_CAST({part}[6] AS INTEGER) <= 59 "
        f"THEN try(make_timestamp({ints}, TRY_CAST({part}[6] AS DOUBLE))) END"
    )


def _integer(props: str, key: str) -> str:
    """'As integer': an integral JSON number, 3 or 3.0."""
    path = f"'$.\"{key}\"'"
    return (
        f"CASE WHEN json_type({props}, {path}) IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract({props}, {path}) AS BIGINT) "
        f"WHEN json_type({props}, {path}) = 'DOUBLE' AND regexp_full_match(CAST(json_extract({props}, {path}) AS VARCHAR), "
        f"'-?[0-9]+\\.0+') THEN CAST(CAST(json_extract({props}, {path}) AS DOUBLE) AS BIGINT) END"
    )


def _list(props: str, key: str) -> str:
    """'As list': the elements of a JSON array as text, else NULL."""
    path = f"'$.\"{key}\"'"
    return f"CASE WHEN json_type({props}, {path}) = 'ARRAY' THEN json_extract_string({props}, {path[:-1]}[*]') END"


SUFFIX = (
    "regexp_replace(array_to_string(list_transform(list_filter(regexp_split_to_array(lower(event), "
    "'[\\s\\x{00A0}]+'), lambda w: w <> ''), lambda w: w[1:3]), ''), '[_/*-]', '', 'g')"
)
NORMALIZED = "regexp_replace(lower(property), '[$ *:-]', '', 'g')"


RUNS_VIEW = """, day_rows AS (SELECT event_date, count(*) AS n FROM feature_rows GROUP BY ALL),
resolved AS (
    SELECT *,
        CASE WHEN date_arg IS NULL THEN CAST(timezone('UTC', requested_at) AS DATE) - 1
             WHEN regexp_full_match(date_arg, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try(make_date(CAST(string_split(date_arg, '-')[3] AS BIGINT),
                                CAST(string_split(date_arg, '-')[2] AS BIGINT),
                                CAST(string_split(date_arg, '-')[1] AS BIGINT))) END AS run_date
    FROM run_requests),
runs AS (
    SELECT r.*,
        CASE WHEN r.date_arg IS NOT NULL AND r.run_date IS NULL THEN 'bad_date'
             WHEN r.date_arg IS NULL AND (r.mode IS NULL OR r.mode NOT IN ('local', 'gcp', 'aws')) THEN 'bad_mode'
             WHEN r.run_date NOT IN (SELECT event_date FROM parsed) THEN 'empty'
             ELSE 'ok' END AS status,
        CASE WHEN r.run_date IN (SELECT event_date FROM parsed)
                  AND NOT (r.date_arg IS NOT NULL AND r.run_date IS NULL)
                  AND NOT (r.date_arg IS NULL AND (r.mode IS NULL OR r.mode NOT IN ('local', 'gcp', 'aws')))
             THEN coalesce(d.n, 0) END AS rows
    FROM resolved r LEFT JOIN day_rows d ON d.event_date = r.run_date)
"""


def queries() -> dict[str, str]:
    """Job name to DuckDB statement."""
    a, b = SPAN
    return {
        "daily_features": with_views(
            f"SELECT {FEATURE_COLUMNS} FROM feature_rows WHERE event_date = DATE '{DEFAULT_DAY}'", "daily"
        ),
        "backfill_features": with_views(
            f"SELECT event_date, {FEATURE_COLUMNS} FROM feature_rows WHERE event_date BETWEEN DATE '{a}' AND DATE '{b}'",
            "daily",
        ),
        "history_features": with_views(f"SELECT {FEATURE_COLUMNS} FROM feature_rows", "history"),
        "first_start_table": with_views("SELECT * FROM first_starts"),
        "conversation_start_table": with_views("SELECT * FROM starts"),
        "ab_voice_table": with_views("SELECT * FROM ab_voice"),
        "conversation_completed_table": with_views(
            f"""SELECT export_file, line_no, event_date, distinct_id,
                   json_extract_string(props, '$."Conversation ID"') AS conversationid,
                   {_integer("props", "Conversation Index")} AS conversationindexconcom,
                   json_extract_string(props, '$."Conversation Started at"') AS conversationstartedatconcom,
                   {_list("props", "Paths Completed")} AS pathscompletedconcom,
                   {_list("props", "Units Shown")} AS unitsshownconcom,
                   {_integer("props", "Duration (s)")} AS "duration(s)concom",
                   {_integer("props", "Emotion Before Scaled")} AS emotionbeforescaledconcom,
                   {_integer("props", "Emotion After Scaled")} AS emotionafterscaledconcom,
                   {_integer("props", "Emotional Delta Scaled")} AS emotionaldeltascaledconcom,
                   json_extract_string(props, '$."Last Unit"') AS lastunitconcom
            FROM parsed WHERE event = 'Conversation Completed'"""
        ),
        "voice_experiment_readout": with_views(VOICE_EXPERIMENT_READOUT),
        "conversation_outcomes": with_views(CONVERSATION_OUTCOMES),
        "flatten_properties_dynamic": with_views(
            f"""PIVOT (
                SELECT export_file, line_no, event_date, event AS eventconcom, e.key AS property, e.value,
                       CASE WHEN {NORMALIZED} IN ('distinct_id', 'conversationid') THEN {NORMALIZED}
                            ELSE {NORMALIZED} || {SUFFIX} END AS column_name
                FROM (SELECT *, unnest(map_entries(properties)) AS e FROM parsed_events
                      WHERE event = 'Conversation Completed'),
                     (SELECT e.key AS property))
            ON column_name USING first(value)
            GROUP BY export_file, line_no, event_date, eventconcom"""
        ),
        "subscription_table": with_views("SELECT * FROM subscriptions"),
        "quarantine_bad_lines": with_views(
            "SELECT export_file, line_no, landed_at, reason, line FROM classified WHERE reason IS NOT NULL"
        ),
        "count_by_event": with_views(
            f"""SELECT d.event_date, n.event, count(p.event) AS lines
            FROM (SELECT DISTINCT event_date FROM parsed) d
            CROSS JOIN (VALUES {ANALYTIC}) n(event)
            LEFT JOIN parsed p ON p.event_date = d.event_date AND p.event = n.event
            GROUP BY ALL"""
        ),
        "conversations_per_user_day": with_views(
            """SELECT event_date, distinct_id, count(DISTINCT conversationid) AS num_convo
            FROM starts WHERE distinct_id IS NOT NULL GROUP BY ALL""",
            "daily",
        ),
        "conversation_gaps": with_views(
            """SELECT export_file, line_no, event_date, distinct_id, conversationid,
                   CAST(started_at AS TIMESTAMP) AS started_at, interval_since_last_s,
                   CAST(floor(interval_since_last_s / 3600.0) AS BIGINT) AS hours_since_last
            FROM gaps""",
            "daily",
        ),
        "null_key_report": with_views(
            f"""SELECT n.event, count(p.event) AS lines,
                   count(p.event) FILTER (WHERE p.distinct_id IS NULL) AS null_distinct_id,
                   count(p.event) FILTER (WHERE json_extract_string(p.props, '$."Conversation ID"') IS NULL)
                       AS null_conversationid
            FROM (VALUES {ANALYTIC}) n(event) LEFT JOIN parsed p ON p.event = n.event GROUP BY ALL"""
        ),
        "subscriptions_by_frequency": with_views(
            """SELECT event_date, frequencysubcon, count(*) AS lines, count(DISTINCT distinct_id) AS users
            FROM subscriptions GROUP BY ALL"""
        ),
        "app_version_by_day": with_views(
            """SELECT event_date, app_versionconsta, count(*) AS starts, count(DISTINCT distinct_id) AS users
            FROM starts GROUP BY ALL"""
        ),
        "repeat_first_starts": with_views(
            """SELECT distinct_id, count(*) AS first_starts, min(event_date) AS first_day,
                   max(event_date) AS last_day, count(DISTINCT event_date) AS days
            FROM first_starts WHERE distinct_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""
        ),
        "late_arrivals": with_views(
            """SELECT event_date, export_day, count(*) AS lines, CAST(export_day - event_date AS INTEGER) AS days_late
            FROM (SELECT event_date,
                         CAST(regexp_extract(export_file, 'exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS export_day
                  FROM parsed)
            WHERE export_day <> event_date GROUP BY ALL"""
        ),
        "expire_partitions": with_views(
            """SELECT event_date, count(*) AS lines, CAST(DATE '2025-05-08' - event_date AS INTEGER) AS age_days,
                   (DATE '2025-05-08' - event_date) > 7 AS expired
            FROM parsed GROUP BY ALL"""
        ),
        "first_start_to_conversation_hours": with_views(
            """SELECT s.event_date, s.distinct_id, f.export_file AS first_export_file, f.line_no AS first_line_no,
                   s.export_file AS start_export_file, s.line_no AS start_line_no, s.conversationid,
                   CAST(floor(date_diff('second', f.installed_at, s.started_at) / 3600.0) AS BIGINT) AS hours_since_start
            FROM first_starts_t f JOIN starts_t s
              ON f.event_date = s.event_date AND f.distinct_id IS NOT DISTINCT FROM s.distinct_id""",
            "daily",
        ),
        "conversations_without_first_start": with_views(
            """SELECT s.event_date, count(*) AS starts,
                   count(*) FILTER (WHERE f.event_date IS NULL) AS orphan_starts,
                   count(DISTINCT s.distinct_id) FILTER (WHERE f.event_date IS NULL) AS orphan_users
            FROM starts s
            LEFT JOIN (SELECT DISTINCT event_date, distinct_id FROM first_starts) f
              ON f.event_date = s.event_date AND f.distinct_id IS NOT DISTINCT FROM s.distinct_id
            GROUP BY ALL"""
        ),
        "top_users_by_conversations": with_views(
            """SELECT CAST(row_number() OVER (ORDER BY conversations DESC, distinct_id) AS INTEGER) AS rank,
                   distinct_id, conversations
            FROM (SELECT distinct_id, count(DISTINCT conversationid) AS conversations
                  FROM starts WHERE distinct_id IS NOT NULL GROUP BY ALL)
            ORDER BY conversations DESC, distinct_id LIMIT 20"""
        ),
        "heaviest_users": with_views(
            """SELECT CAST(row_number() OVER (ORDER BY lines DESC, distinct_id NULLS LAST) AS INTEGER) AS rank,
                   distinct_id, lines, lines / (SELECT count(*) FROM parsed) AS share
            FROM (SELECT distinct_id, count(*) AS lines FROM parsed GROUP BY ALL)
            ORDER BY lines DESC, distinct_id NULLS LAST LIMIT 10"""
        ),
        "daily_path_counts": with_views(
            "SELECT event_date, column_name, CAST(sum(v) AS BIGINT) AS rows FROM (SELECT event_date, "
            + ", ".join(TEMPLATE_PATH_COLUMNS)
            + f" FROM feature_rows WHERE event_date BETWEEN DATE '{a}' AND DATE '{b}') "
            + "UNPIVOT (v FOR column_name IN (" + ", ".join(TEMPLATE_PATH_COLUMNS) + ")) GROUP BY ALL",
            "daily",
        ),
        "arm_outcomes": with_views(
            """SELECT valueabonbvoi, count(*) AS rows, count(DISTINCT distinct_id) AS users,
                   count(DISTINCT (distinct_id, conversationid))
                       FILTER (WHERE distinct_id IS NOT NULL AND conversationid IS NOT NULL) AS conversations,
                   count(frequencysubcon) AS subscribed_rows, avg(num_convo) AS avg_num_convo
            FROM feature_rows GROUP BY ALL""",
            "history",
        ),
            "user_activity_summary": with_views(
            """SELECT distinct_id, count(*) AS lines, min(event_date) AS first_seen, max(event_date) AS last_seen,
                   count(DISTINCT event_date) AS active_days,
                   count(*) FILTER (WHERE event = 'Company First Start') AS first_starts,
                   count(DISTINCT json_extract_string(props, '$."Conversation ID"'))
                       FILTER (WHERE event = 'Conversation Started') AS conversations,
                   count(*) FILTER (WHERE event = 'Conversation Completed') AS completions
            FROM parsed WHERE distinct_id IS NOT NULL GROUP BY ALL"""
        ),
        "processing_lag_by_day": with_views(
            """SELECT event_date, count(*) AS lines, avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms,
                   count(*) FILTER (WHERE lag_ms > 86400000) AS late_lines
            FROM (SELECT event_date,
                         CAST(json_extract(props, '$.mp_processing_time_ms') AS BIGINT) - 1000 * time AS lag_ms
                  FROM parsed
                  WHERE json_type(props, '$.mp_processing_time_ms') IN ('UBIGINT', 'BIGINT'))
            GROUP BY ALL"""
        ),
        "multi_hot_paths": with_views(
            "SELECT export_file, line_no, distinct_id, conversationid, "
            + _path_cols("pathscompletedconcom").replace("\n        ", " ")
            + " FROM completions"
        ),
        "unmatched_completions": with_views(
            """SELECT c.export_file, c.line_no, c.event_date, c.distinct_id, c.conversationid,
                   EXISTS (SELECT 1 FROM starts o WHERE o.distinct_id IS NOT DISTINCT FROM c.distinct_id
                           AND o.conversationid IS NOT DISTINCT FROM c.conversationid) AS start_elsewhere
            FROM completions c
            WHERE NOT EXISTS (SELECT 1 FROM starts s WHERE s.event_date = c.event_date
                              AND s.distinct_id IS NOT DISTINCT FROM c.distinct_id
                              AND s.conversationid IS NOT DISTINCT FROM c.conversationid)"""
        ),
        "feature_row_fanout": with_views(
            f"""SELECT event_date, distinct_id, conversationid, count(*) AS rows,
                   count(DISTINCT (app_versionconsta, conversationindexconsta, conversationstartedatconsta,
                       valueabonbvoi, datelocaltimecomfirsta, frequencysubcon, {", ".join(TEMPLATE_PATH_COLUMNS)},
                       hours_since_start, num_convo, hours_since_last)) AS distinct_rows
            FROM feature_rows WHERE event_date BETWEEN DATE '{a}' AND DATE '{b}'
            GROUP BY ALL HAVING count(*) > 1""",
            "daily",
        ),
        "feature_day_profile": with_views(
            f"""SELECT d.event_date, count(f.event_date) AS rows,
                   count(DISTINCT f.distinct_id) AS users, count(DISTINCT f.conversationid) AS conversations,
                   count(f.event_date) FILTER (WHERE f.valueabonbvoi = '1') AS voice_rows,
                   count(f.event_date) FILTER (WHERE f.valueabonbvoi = '2') AS no_voice_rows,
                   count(f.event_date) FILTER (WHERE f.valueabonbvoi IS NULL) AS unassigned_rows,
                   count(f.event_date) FILTER (WHERE f.frequencysubcon IS NOT NULL) AS subscribed_rows,
                   count(f.event_date) FILTER (WHERE f.conversationstartedatconsta IS NULL
                                                OR f.datelocaltimecomfirsta IS NULL) AS bad_time_rows,
                   min(f.hours_since_start) AS min_hours_since_start,
                   max(f.hours_since_start) AS max_hours_since_start,
                   avg(f.num_convo) AS mean_num_convo
            FROM (SELECT DISTINCT event_date FROM typed WHERE event_date BETWEEN DATE '{a}' AND DATE '{b}') d
            LEFT JOIN feature_rows f ON f.event_date = d.event_date
            GROUP BY ALL""",
            "daily",
        ),
        "conversion_funnel_daily": with_views(
            """SELECT d.event_date,
                   count(DISTINCT t.distinct_id) FILTER (WHERE t.event = 'Company First Start') AS installed,
                   count(DISTINCT t.distinct_id) FILTER (WHERE t.event = 'Conversation Started') AS started,
                   count(DISTINCT t.distinct_id) FILTER (WHERE t.event = 'Conversation Completed') AS completed,
                   count(DISTINCT t.distinct_id) FILTER (WHERE t.event = 'A/B - Onboard - Voice') AS assigned,
                   count(DISTINCT t.distinct_id) FILTER (WHERE t.event = 'Subscription Confirmed') AS subscribed
            FROM (SELECT DISTINCT event_date FROM parsed) d LEFT JOIN typed t ON t.event_date = d.event_date
            GROUP BY ALL"""
        ),
        "cohort_retention": with_views(
            """, cohort_members AS (
                SELECT distinct_id, min(event_date) AS cohort_day FROM first_starts
                WHERE distinct_id IS NOT NULL GROUP BY ALL)
            SELECT c.cohort_day, CAST(o.k AS INTEGER) AS day_offset, c.cohort_users,
                   (SELECT count(*) FROM cohort_members m
                    WHERE m.cohort_day = c.cohort_day
                      AND EXISTS (SELECT 1 FROM starts s WHERE s.distinct_id = m.distinct_id
                                  AND s.event_date = m.cohort_day + CAST(o.k AS INTEGER))) AS active_users
            FROM (SELECT cohort_day, count(*) AS cohort_users FROM cohort_members GROUP BY ALL) c,
                 range(0, 29) o(k)
            WHERE c.cohort_day + CAST(o.k AS INTEGER) <= DATE '2025-04-30'"""
        ),
            "units_shown_frequency": with_views(
            """SELECT unit, count(DISTINCT (export_file, line_no)) AS completions, count(*) AS shows
            FROM (SELECT export_file, line_no, unnest(json_extract_string(props, '$."Units Shown"[*]')) AS unit
                  FROM parsed
                  WHERE event = 'Conversation Completed' AND json_type(props, '$."Units Shown"') = 'ARRAY')
            WHERE unit IS NOT NULL GROUP BY ALL"""
        ),
        "discover_labels": with_views(
            """SELECT label, 'path_' || replace(lower(label), ' ', '_') AS column_name,
                   count(DISTINCT (export_file, line_no)) AS completions,
                   'path_' || replace(lower(label), ' ', '_') IN (SELECT column_name FROM path_vocabulary) AS in_vocabulary
            FROM (SELECT export_file, line_no, unnest(coalesce(pathscompletedconcom, ['N'])) AS label FROM completions)
            WHERE label IS NOT NULL GROUP BY ALL"""
        ),
        "unlisted_labels_by_day": with_views(
            """SELECT event_date, column_name, count(DISTINCT (export_file, line_no)) AS completions
            FROM (SELECT event_date, export_file, line_no, 'path_' || replace(lower(label), ' ', '_') AS column_name
                  FROM (SELECT event_date, export_file, line_no,
                               unnest(coalesce(pathscompletedconcom, ['N'])) AS label FROM completions))
            WHERE column_name IS NOT NULL AND column_name NOT IN (SELECT column_name FROM path_vocabulary)
            GROUP BY ALL"""
        ),
        "missing_labels": with_views(
            """SELECT column_name, header_position FROM path_vocabulary
            WHERE column_name NOT IN (
                SELECT 'path_' || replace(lower(label), ' ', '_')
                FROM (SELECT unnest(coalesce(pathscompletedconcom, ['N'])) AS label FROM completions)
                WHERE label IS NOT NULL)"""
        ),
        "days_touched_by_landings": (
            """SELECT event_date, count(DISTINCT (export_file, landed_at)) AS landings, max(landed_at) AS last_landed_at
            FROM (SELECT export_file, landed_at,
                         DATE '1970-01-01' + CAST(floor(CAST(json_extract(line, '$.properties.time') AS BIGINT) / 86400)
                                                  AS INTEGER) AS event_date
                  FROM export_lines
                  WHERE coalesce(try(json_valid(line)), false) AND try(json_type(line)) = 'OBJECT'
                    AND try(json_type(line, '$.event')) = 'VARCHAR'
                    AND try(json_type(line, '$.properties')) = 'OBJECT'
                    AND try(json_type(line, '$.properties.time')) IN ('UBIGINT', 'BIGINT'))
            GROUP BY ALL"""
        ),
            "scan_events_jsonl": with_views("SELECT * FROM parsed_events"),
        "scan_events_by_date_and_name": with_views(
            f"""SELECT * FROM parsed_events
            WHERE event_date BETWEEN DATE '{a}' AND DATE '{b}'
              AND event IN (SELECT event FROM (VALUES {ANALYTIC}) n(event))"""
        ),
        "deduplicated_events": with_views(
            """SELECT export_file, line_no, landed_at, event, event_date, time, distinct_id, properties
            FROM (SELECT *, row_number() OVER (PARTITION BY event, properties['$insert_id']
                                               ORDER BY landed_at, export_file, line_no) AS rn
                  FROM parsed_events)
            WHERE properties['$insert_id'] IS NULL OR rn = 1"""
        ),
        "stage_raw_events": with_views(
            f"""SELECT '{RUN_ID}' AS run_id, export_file, line_no, landed_at, event, event_date, time, distinct_id,
                   properties
            FROM parsed_events WHERE event_date = DATE '{DEFAULT_DAY}'"""
        ),
        "export_daily_csv": with_views(
            f"SELECT event_date, {FEATURE_COLUMNS} FROM feature_rows WHERE event_date BETWEEN DATE '{a}' AND DATE '{b}'",
            "daily",
        ),
        "shift_timestamps": with_views(
            f"""SELECT * REPLACE (conversationstartedatconsta + INTERVAL {SHIFT_DAYS} DAY AS conversationstartedatconsta,
                                  datelocaltimecomfirsta + INTERVAL {SHIFT_DAYS} DAY AS datelocaltimecomfirsta)
            FROM (SELECT {FEATURE_COLUMNS} FROM feature_rows WHERE event_date = DATE '{DEFAULT_DAY}')""",
            "daily",
        ),
            "event_suffixes": with_views(f"SELECT event, {SUFFIX} AS suffix, count(*) AS lines FROM parsed GROUP BY ALL"),
        "property_catalog": with_views(
            f"""SELECT event, property, {NORMALIZED} AS normalized,
                   CASE WHEN {NORMALIZED} IN ('distinct_id', 'conversationid') THEN {NORMALIZED}
                        ELSE {NORMALIZED} || {SUFFIX} END AS column_name,
                   count(*) AS lines
            FROM (SELECT event, unnest(json_keys(props)) AS property FROM parsed) GROUP BY ALL"""
        ),
        "property_name_collisions": with_views(
            f""", keyed AS (
                SELECT export_file, line_no, event, property, {NORMALIZED} AS normalized
                FROM (SELECT export_file, line_no, event, unnest(json_keys(props)) AS property FROM parsed))
            SELECT k.event, k.normalized, k.keys, coalesce(l.lines, 0) AS lines
            FROM (SELECT event, normalized, list_sort(list(DISTINCT property)) AS keys FROM keyed
                  GROUP BY ALL HAVING count(DISTINCT property) >= 2) k
            LEFT JOIN (SELECT event, normalized, count(*) AS lines
                       FROM (SELECT event, normalized, export_file, line_no FROM keyed
                             GROUP BY ALL HAVING count(*) >= 2) GROUP BY ALL) l
              ON l.event = k.event AND l.normalized = k.normalized"""
        ),
        "property_value_types": with_views(
            """SELECT event, property,
                   CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
                          WHEN 'DOUBLE' THEN 'decimal' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                          WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' END AS json_type,
                   count(*) AS lines
            FROM (SELECT event, property, json_type(props, '$."' || property || '"') AS t
                  FROM (SELECT event, props, unnest(json_keys(props)) AS property FROM parsed))
            GROUP BY ALL"""
        ),
        "time_format_audit": with_views(
            f"""SELECT event, field, lines, absent, well_formed, lines - absent - well_formed AS malformed
            FROM (SELECT event, f.field, count(*) AS lines,
                         count(*) FILTER (WHERE json_type(props, f.path) IS NOT NULL) AS carried,
                         count(*) FILTER (WHERE json_type(props, f.path) IS NULL OR json_type(props, f.path) = 'NULL')
                             AS absent,
                         count(*) FILTER (WHERE ({_parse_time("json_extract_string(props, f.path)")}) IS NOT NULL)
                             AS well_formed
                  FROM parsed,
                       (VALUES ('Date: Local Time', '$."Date: Local Time"'),
                               ('Conversation Started at', '$."Conversation Started at"')) f(field, path)
                  GROUP BY ALL)
            WHERE carried > 0"""
        ),
        "export_file_manifest": with_views(
            """SELECT m.export_file, m.export_day, m.landings, m.first_landed_at, m.last_landed_at, m.lines,
                   coalesce(b.bad_lines, 0) AS bad_lines,
                   CAST(floor((epoch(m.first_landed_at) - epoch(CAST(m.export_day + 1 AS TIMESTAMP))) / 3600) AS BIGINT)
                       AS delay_hours
            FROM (SELECT export_file,
                         CAST(regexp_extract(export_file, 'exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS export_day,
                         count(DISTINCT landed_at) AS landings, min(landed_at) AS first_landed_at,
                         max(landed_at) AS last_landed_at, count(DISTINCT line_no) AS lines
                  FROM export_lines GROUP BY ALL) m
            LEFT JOIN (SELECT export_file, count(*) AS bad_lines FROM classified WHERE reason IS NOT NULL GROUP BY ALL) b
              ON b.export_file = m.export_file"""
        ),
        "user_timeline": with_views(
            """SELECT distinct_id,
                   row_number() OVER (PARTITION BY distinct_id ORDER BY started_at ASC NULLS LAST,
                                      conversationid ASC NULLS LAST, export_file, line_no) AS position,
                   conversationid, CAST(started_at AS TIMESTAMP) AS started_at, event_date, export_file, line_no
            FROM starts_t WHERE distinct_id IS NOT NULL""",
            "history",
        ),
        "completion_outcomes_by_path": with_views(
            ", outcomes AS (SELECT "
            + _path_cols("paths").replace("\n        ", " ")
            + f""", {_integer("props", "Duration (s)")} AS d,
                   {_integer("props", "Emotion After Scaled")} - {_integer("props", "Emotion Before Scaled")} AS e
                FROM typed JOIN parsed USING (export_file, line_no) WHERE typed.event = 'Conversation Completed')
            """
            + " UNION ALL ".join(
                f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 1) AS completions, "
                f"avg(d) FILTER (WHERE {c} = 1) AS avg_duration_s, avg(e) FILTER (WHERE {c} = 1) AS avg_emotion_change "
                "FROM outcomes"
                for c in TEMPLATE_PATH_COLUMNS
            )
        ),
        "duplicate_events": with_views(
            """SELECT event, properties['$insert_id'] AS insert_id, count(*) AS copies,
                   count(DISTINCT export_file) AS files,
                   count(DISTINCT CAST(list_sort(map_entries(properties)) AS VARCHAR)) = 1 AS identical
            FROM parsed_events WHERE properties['$insert_id'] IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""
        ),
        "require_nonempty": with_views(
            """SELECT CAST(d AS DATE) AS event_date
            FROM range(TIMESTAMP '2025-01-25', TIMESTAMP '2025-05-06', INTERVAL 1 DAY) t(d)
            WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT event_date FROM parsed)"""
        ),
        "history_features_deduplicated": with_views(
            f"SELECT {FEATURE_COLUMNS} FROM feature_rows", "history", deduplicated=True
        ),
        "reconcile_daily_history": with_views(
            f""", d_rows AS (SELECT {FEATURE_COLUMNS} FROM d_feature_rows WHERE event_date BETWEEN DATE '{a}' AND DATE '{b}'),
            h_rows AS (SELECT {FEATURE_COLUMNS} FROM h_feature_rows),
            one_sided AS (
                SELECT DISTINCT distinct_id, conversationid FROM (SELECT * FROM d_rows EXCEPT SELECT * FROM h_rows)
                UNION
                SELECT DISTINCT distinct_id, conversationid FROM (SELECT * FROM h_rows EXCEPT SELECT * FROM d_rows)),
            dk AS (SELECT distinct_id, conversationid, count(*) AS n FROM d_rows GROUP BY ALL),
            hk AS (SELECT distinct_id, conversationid, count(*) AS n FROM h_rows GROUP BY ALL)
            SELECT CASE WHEN dk.n IS NOT NULL THEN dk.distinct_id ELSE hk.distinct_id END AS distinct_id,
                   CASE WHEN dk.n IS NOT NULL THEN dk.conversationid ELSE hk.conversationid END AS conversationid,
                   CASE WHEN hk.n IS NULL THEN 'daily_only' WHEN dk.n IS NULL THEN 'history_only'
                        WHEN EXISTS (SELECT 1 FROM one_sided o WHERE o.distinct_id IS NOT DISTINCT FROM dk.distinct_id
                                     AND o.conversationid IS NOT DISTINCT FROM dk.conversationid) THEN 'changed'
                        ELSE 'equal' END AS status,
                   coalesce(dk.n, 0) AS daily_rows, coalesce(hk.n, 0) AS history_rows
            FROM dk FULL JOIN hk ON dk.distinct_id IS NOT DISTINCT FROM hk.distinct_id
                                AND dk.conversationid IS NOT DISTINCT FROM hk.conversationid""",
            "both",
        ),
        "run_requested_days": with_views(RUNS_VIEW + "SELECT run_id, requested_at, run_date, status, rows FROM runs", "daily"),
        "publish_export": with_views(
            RUNS_VIEW
            + """SELECT run_id, requested_at, run_date,
                   export_dir || CAST(run_date AS VARCHAR) || '-daily_export.csv' AS destination, rows
            FROM runs WHERE status = 'ok' AND export_dir IS NOT NULL""",
            "daily",
        ),
    }

