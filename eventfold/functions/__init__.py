"""Column expressions shared by the operators: names, times, typed values and encodings."""

from eventfold.functions.encoding import fill_missing_labels, label_encode, multi_hot
from eventfold.functions.names import event_suffix, namespaced_column, normalize_property, path_column
from eventfold.functions.times import (
    floor_hours,
    hours_between,
    is_well_formed,
    parse_local_time,
    seconds_between,
    shift_days,
    unix_date,
)
from eventfold.functions.values import as_integer, as_integer_text, as_list, as_list_text, as_text

__all__ = [
    "as_integer",
    "as_integer_text",
    "as_list",
    "as_list_text",
    "as_text",
    "event_suffix",
    "fill_missing_labels",
    "floor_hours",
    "hours_between",
    "is_well_formed",
    "label_encode",
    "multi_hot",
    "namespaced_column",
    "normalize_property",
    "parse_local_time",
    "path_column",
    "seconds_between",
    "shift_days",
    "unix_date",
]
