"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import re
from collections import defaultdict
from datetime import datetime

from tallyloom.sources.schemas import FEEDS, INTEGER, TIME


def match_pairs_greedily(events: list[tuple], max_gap) -> list[tuple]:
    """Match ``(time, is_left, id)`` events one-to-one within ``max_gap``, smallest gap first.

    Returns ``(left id, right id, gap)`` tuples. Unmatched events have None for the other ID and the gap.
    """
    left_events, right_events = (
        [event for event in events if event[1] is side] for side in (True, False)
    )
    matched, pairs = set(), []
    for gap, left_id, right_id in sorted(
        (abs(a[0] - b[0]), a[2], b[2]) for a in left_events for b in right_events
    ):
        if gap <= max_gap and not {(True, left_id), (False, right_id)} & matched:
            matched |= {(True, left_id), (False, right_id)}
            pairs.append((left_id, right_id, gap))
    unmatched = [event[1:] for event in events if event[1:] not in matched]
    return pairs + [
        (event_id, None, None) if is_left else (None, event_id, None)
        for is_left, event_id in unmatched
    ]


def find_connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in roots:
                roots[node] = root
                frontier += neighbours[node]
    return roots


def parse_csv_fields(line: str) -> list[str]:
    """Parse a CSV line character by character. Return an empty list if it is empty or has malformed quoting."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return []
        else:
            fields[-1] += char
            state = "plain"
    return fields if line and state != "quoted" else []


def split_text_lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").split("\n")


def parse_csv_records(
    file: dict, require_key: bool = False
) -> list[tuple[int, dict | None, str | None]]:
    """Return ``(line number, typed row, reject reason)`` for each record in a delivered CSV file."""
    header, *lines = split_text_lines(file["csv_text"])
    column_names = parse_csv_fields(header)
    feed = FEEDS[file["feed"]]

    def parse_record(line: str) -> tuple[dict | None, str | None]:
        if not set(feed.columns) <= set(column_names):
            return None, "missing_column"
        fields, row = parse_csv_fields(line), {}
        if len(fields) != len(column_names):
            return None, "field_count"
        for name, data_type in feed.columns.items():
            try:
                row[name] = _parse_value(fields[column_names.index(name)], data_type)
            except ValueError:
                return None, "bad_time" if data_type == TIME else "bad_integer"
        return (
            (None, "null_key") if require_key and row[feed.key] is None else (row, None)
        )

    return [
        (line_number, *parse_record(line))
        for line_number, line in enumerate(lines, start=2)
        if line
    ]


def _parse_value(text: str, data_type):
    if not text:
        return None
    if data_type == INTEGER:
        if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
            raise ValueError(text)
        return int(text)
    if data_type == TIME:
        if datetime.strptime(text, "%Y-%m-%dT%H:%M:%S").isoformat() != text:
            raise ValueError(text)
        return datetime.fromisoformat(text)
    return text
