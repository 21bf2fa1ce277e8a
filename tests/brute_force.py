"""Pure-Python reference implementations of the jobs that cannot be expressed in SQL."""

import json
from collections import Counter, defaultdict

EVENT_TYPES = {"created", "like", "add_tags", "remove_tags", "commented"}


def split_records(text):
    """Return the complete JSON records in the text and whether it ends with a truncated one."""
    records = []
    current = ""
    depth = 0
    state = "plain"
    for character in text:
        if not depth and character != "{":
            continue
        current += character
        if state == "escaped":
            state = "string"
        elif state == "string":
            state = {"\\": "escaped", '"': "plain"}.get(character, "string")
        elif character == '"':
            state = "string"
        else:
            depth += {"{": 1, "}": -1}.get(character, 0)
            if not depth:
                records.append(current)
                current = ""
    return records, depth > 0


def decode(record):
    """Parse a record into tuples of (event number, six event fields, failed validation rules)."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(record, parse_constant=reject_constant)
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return [(0, *[None] * 6, "json")]
    if isinstance(value.get("events"), list):
        return [
            (number, *_validate_event(item))
            for number, item in enumerate(value["events"], 1)
        ]
    return [(0, *_validate_event(value))]


def _validate_event(item):
    def get_field(key, expected_type):
        value = item.get(key) if isinstance(item, dict) else None
        is_valid = type(value) is expected_type and (
            expected_type is not int or -(2**63) <= value < 2**63
        )
        return value if is_valid else None

    user_id, video_id, timestamp = (
        get_field(key, int) for key in ("user_id", "video_id", "timestamp")
    )
    event_type, tags = get_field("event", str), get_field("tags", list)
    tags = (
        ",".join(tags) if tags and all(isinstance(tag, str) for tag in tags) else None
    )
    violations = {
        "user_id": user_id is None,
        "video_id": video_id is None,
        "event": event_type not in EVENT_TYPES,
        "timestamp": timestamp is None or timestamp <= 0,
    }
    reasons = ",".join(rule for rule, failed in violations.items() if failed)
    return (
        user_id,
        video_id,
        event_type,
        timestamp,
        tags,
        get_field("comment", str),
        reasons,
    )


def file_records(files):
    return [
        (name, number, record)
        for name, text in files.items()
        if name.endswith(".jsonl")
        for number, record in enumerate(split_records(text)[0], 1)
    ]


def file_events(files):
    """Return (file name, record number, event number, six event fields, failed rules) per event."""
    return [
        (*location, *event)
        for *location, record in file_records(files)
        for event in decode(record)
    ]


def line_events(files):
    """Return (file name, six event fields, failed rules) per event in line-delimited files."""
    return [
        (name, *event[1:])
        for name, text in files.items()
        if name.endswith(".jsonl")
        for line in text.split("\n")
        if line.removesuffix("\r").strip(" \t")
        for event in decode(line)
    ]


def file_audit(files):
    audit, seen = [], set()
    for name in sorted(name for name in files if name.endswith(".jsonl")):
        records, truncated = split_records(files[name])
        events = [event for record in records for event in decode(record)]
        valid = [event[1:-1] for event in events if not event[-1]]
        counts = (
            len(valid),
            len(events) - len(valid),
            len(set(valid)),
            len(seen & set(valid)),
        )
        audit.append((name, len(records), truncated, *counts))
        seen.update(valid)
    return audit


def page_rank(edges, iterations=20, damping=0.85):
    nodes = {node for edge in edges for node in edge}
    out_degrees = Counter(source for source, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        contributions = Counter()
        for source, target in edges:
            contributions[target] += scores[source] / out_degrees[source]
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degrees[node]
        )
        scores = {
            node: (1 - damping) / len(nodes)
            + damping * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return scores


def k_core(edges, k):
    """Return the degree of each node in the k-core."""
    while True:
        degrees = Counter(node for edge in edges for node in edge)
        remaining_edges = [
            edge for edge in edges if all(degrees[node] >= k for node in edge)
        ]
        if len(remaining_edges) == len(edges):
            return degrees
        edges = remaining_edges


def group_values_by_key(pairs):
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups
