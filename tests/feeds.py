"""Builders for synthetic change feed rows. Times are given in hours since 2024-03-01 00:00."""

from datetime import datetime, timedelta

from tests.helpers import type_line


def timestamp_at(hours):
    return datetime(2024, 3, 1) + timedelta(hours=hours)


def make_edit(rev_id, hour, title, body, op="save", delay=0):
    return rev_id, timestamp_at(hour), timestamp_at(hour + delay), title, op, body


def make_type_change(change_id, hour, op, title, class_name):
    return (
        change_id,
        timestamp_at(hour),
        timestamp_at(hour),
        op,
        type_line(title, class_name),
    )
