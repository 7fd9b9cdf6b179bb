"""Event specs and fixed vocabularies of the conversation feature pipeline.

The pipeline turns a product-analytics event log into one row per joined
conversation.  Five event types carry the job; this module names them, the
columns each one contributes and the layout of the feature table.
"""

from __future__ import annotations

from dataclasses import dataclass

# Exact event names of the five analytic event types, in pipeline order.
FIRST_START = "Company First Start"
CONVERSATION_STARTED = "Conversation Started"
CONVERSATION_COMPLETED = "Conversation Completed"
AB_VOICE = "A/B - Onboard - Voice"
SUBSCRIPTION = "Subscription Confirmed"

ANALYTIC_EVENTS = (FIRST_START, CONVERSATION_STARTED, CONVERSATION_COMPLETED, AB_VOICE, SUBSCRIPTION)

# The two join keys never take an event suffix.
USER_KEY = "distinct_id"
CONVERSATION_KEY = "conversationid"
UNSUFFIXED_COLUMNS = (USER_KEY, CONVERSATION_KEY)

# Characters removed from an event name after its words are cut to three letters.
SUFFIX_STRIP_CHARS = "_/-*"
# Characters removed from a lower-cased property key to form a column name.
PROPERTY_STRIP_CHARS = "$ -*:"

# Arm labels of the onboarding voice experiment and their codes.
VOICE_ARM_CODES = {"With Voice": "1", "No Voice": "2"}

# A completion without a path list counts as this single label.
MISSING_PATHS_LABEL = "N"
PATH_PREFIX = "path_"

# Subscriptions of this frequency are left out of the feature table.
EXCLUDED_FREQUENCY = "monthly"

# Default span of the event log and retention floor.
SPAN_FIRST_DAY = "2025-02-01"
SPAN_LAST_DAY = "2025-04-30"
MIN_RETENTION_DAYS = 5

# Job modes and the order of the DD-MM-YYYY run argument.
RUN_MODES = ("local", "gcp", "aws")


@dataclass(frozen=True)
class Field:
    """One typed column of a per-event table, taken from one property."""

    column: str
    prop: str
    kind: str = "text"  # text | integer | list


@dataclass(frozen=True)
class EventSpec:
    """An event type, the suffix that namespaces its columns and the fields the jobs use."""

    name: str
    suffix: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]


FIRST_START_SPEC = EventSpec(
    FIRST_START,
    "comfirsta",
    (
        Field("datelocaltimecomfirsta", "Date: Local Time"),
        Field("app_versioncomfirsta", "$app_version"),
    ),
)

CONVERSATION_STARTED_SPEC = EventSpec(
    CONVERSATION_STARTED,
    "consta",
    (
        Field("conversationid", "Conversation ID"),
        Field("app_versionconsta", "$app_version"),
        Field("conversationindexconsta", "Conversation Index", "integer"),
        Field("conversationstartedatconsta", "Conversation Started at"),
    ),
)

CONVERSATION_COMPLETED_SPEC = EventSpec(
    CONVERSATION_COMPLETED,
    "concom",
    (
        Field("conversationid", "Conversation ID"),
        Field("conversationindexconcom", "Conversation Index", "integer"),
        Field("conversationstartedatconcom", "Conversation Started at"),
        Field("pathscompletedconcom", "Paths Completed", "list"),
        Field("unitsshownconcom", "Units Shown", "list"),
        Field("duration(s)concom", "Duration (s)", "integer"),
        Field("emotionbeforescaledconcom", "Emotion Before Scaled", "integer"),
        Field("emotionafterscaledconcom", "Emotion After Scaled", "integer"),
        Field("emotionaldeltascaledconcom", "Emotional Delta Scaled", "integer"),
        Field("lastunitconcom", "Last Unit"),
    ),
)

AB_VOICE_SPEC = EventSpec(
    AB_VOICE,
    "abonbvoi",
    (
        Field("conversationid", "Conversation ID"),
        Field("conversationindexabonbvoi", "Conversation Index", "integer"),
        Field("valueabonbvoi", "Value"),
    ),
)

SUBSCRIPTION_SPEC = EventSpec(
    SUBSCRIPTION,
    "subcon",
    (
        Field("conversationid", "Conversation ID"),
        Field("frequencysubcon", "Frequency"),
        Field("pricesubcon", "Price"),
        Field("currencysubcon", "Currency"),
    ),
)

EVENT_SPECS = {
    s.name: s
    for s in (FIRST_START_SPEC, CONVERSATION_STARTED_SPEC, CONVERSATION_COMPLETED_SPEC, AB_VOICE_SPEC, SUBSCRIPTION_SPEC)
}

# Properties read as numbers or lists, whose JSON type therefore matters.
INTEGER_PROPERTIES = tuple(
    sorted({f.prop for s in EVENT_SPECS.values() for f in s.fields if f.kind == "integer"} | {"mp_processing_time_ms"})
)
LIST_PROPERTIES = tuple(sorted({f.prop for s in EVENT_SPECS.values() for f in s.fields if f.kind == "list"}))

# Leading columns of the feature table, before the path_* block.
FEATURE_HEAD = (
    "distinct_id",
    "conversationid",
    "app_versionconsta",
    "conversationindexconsta",
    "conversationstartedatconsta",
    "valueabonbvoi",
    "datelocaltimecomfirsta",
    "frequencysubcon",
)
# Trailing computed columns of the feature table, after the path_* block.
FEATURE_TAIL = ("hours_since_start", "num_convo", "hours_since_last")

FEATURE_HEAD_TYPES = {
    "distinct_id": "string",
    "conversationid": "string",
    "app_versionconsta": "string",
    "conversationindexconsta": "bigint",
    "conversationstartedatconsta": "timestamp_ntz",
    "valueabonbvoi": "string",
    "datelocaltimecomfirsta": "timestamp_ntz",
    "frequencysubcon": "string",
}
FEATURE_TAIL_TYPES = {"hours_since_start": "bigint", "num_convo": "bigint", "hours_since_last": "bigint"}


def feature_columns(vocabulary: list[str]) -> list[str]:
    """Column order of the feature table for a sorted path vocabulary."""
    return [*FEATURE_HEAD, *sorted(vocabulary), *FEATURE_TAIL]


def feature_ddl(vocabulary: list[str], with_date: bool = False) -> str:
    """DDL schema string of the feature table, optionally led by event_date."""
    parts = ["event_date DATE"] if with_date else []
    parts += [f"`{c}` {t.upper()}" for c, t in FEATURE_HEAD_TYPES.items()]
    parts += [f"`{c}` INT" for c in sorted(vocabulary)]
    parts += [f"`{c}` {t.upper()}" for c, t in FEATURE_TAIL_TYPES.items()]
    return ", ".join(parts)
