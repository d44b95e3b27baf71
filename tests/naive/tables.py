"""Load the input tables as Python objects and provide shared decoding and hierarchy resolution helpers."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class JsonDecimal(Decimal):
    """A JSON number with a fraction or an exponent that preserves its source text."""

    def __init__(self, text):
        self.text = text


def parse_object(text):
    """Parse text as strict JSON, returning None if it is malformed or not an object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text, parse_constant=reject_constant, parse_float=JsonDecimal
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_json_text(value):
    if value is None or isinstance(value, str):
        return value
    return re.sub(
        "[\U00010000-\U0010ffff]", _surrogate_escapes, _to_compact_json(value)
    )


def _to_compact_json(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return (
        value.text
        if isinstance(value, JsonDecimal)
        else json.dumps(value, ensure_ascii=False)
    )


def _surrogate_escapes(match):
    """Escape a non-BMP character as a surrogate pair in uppercase hex, matching Spark's compact JSON."""
    return json.dumps(match[0])[1:-1].upper().replace("U", "u")


def get_string_field(payload, key):
    return payload[key] if isinstance(payload.get(key), str) else None


def is_number(value):
    return isinstance(value, int | Decimal) and not isinstance(value, bool)


def lineage(path):
    return " > ".join(path) if path else None


def floor_time(timestamp, seconds):
    return timestamp - (timestamp - EPOCH) % timedelta(seconds=seconds)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def walk_to_root(parents, node):
    """Follow parent links and return the visited ids and the missing or repeated id that ended the traversal.

    The second value is None if a root was reached.
    """
    visited = {}
    while node in parents and node not in visited:
        visited[node] = True
        node = parents[node]
    return list(visited), node


def build_root_paths(parents):
    traversals = {node: walk_to_root(parents, node) for node in parents}
    return {
        node: visited[::-1]
        for node, (visited, stop_id) in traversals.items()
        if stop_id is None
    }


def distinct_parents(parent_ids):
    return [
        parent_id
        for parent_id in dict.fromkeys(parent_ids or [])
        if parent_id is not None
    ]


class Tables:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def rows(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def messages(self):
        """Messages from both topics in arrival order, each with a decoded payload or a rejection reason."""
        messages = []
        for topic, table in (
            ("nodes", "node_messages"),
            ("products", "product_messages"),
        ):
            for message in self.rows(table):
                message.topic = topic
                message.reason = self._decode(message)
                messages.append(message)
        return sorted(messages, key=lambda message: (message.seq, message.topic))

    @staticmethod
    def _decode(message):
        if not message.msg_value:
            return "no_value"
        try:
            message.doc = message.msg_value.decode()
        except UnicodeDecodeError:
            return "bad_encoding"
        message.payload = payload = parse_object(message.doc)
        if payload is None:
            return "not_object"
        if payload.get("id") is None:
            return "no_id"
        if message.topic == "products" and "parentIds" not in payload:
            return "no_parent_ids"
        message.id, message.parent_id = to_json_text(payload["id"]), to_json_text(
            payload.get("parentId")
        )
        raw_ids = payload.get("parentIds")
        message.parent_ids = (
            [to_json_text(raw_id) for raw_id in raw_ids]
            if isinstance(raw_ids, list)
            else []
        )
        return None

    @cached_property
    def products(self):
        return [
            message
            for message in self.messages
            if message.topic == "products" and not message.reason
        ]

    @cached_property
    def nodes(self):
        return [
            message
            for message in self.messages
            if message.topic == "nodes" and not message.reason
        ]

    @cached_property
    def resolved(self):
        """Resolved node records, in the order emitted by a consumer processing one message at a time."""
        latest = {}
        pending = defaultdict(list)
        emitted = []
        for message in self.nodes:
            if message.parent_id is not None and message.parent_id not in latest:
                pending[message.parent_id].append(message)
                continue
            frontier = [message]
            while frontier:
                for record in frontier:
                    record.resolved_seq, parent = message.seq, latest.get(
                        record.parent_id
                    )
                    record.parent_seq = parent and parent.seq
                    record.chain = [*parent.chain, record] if parent else [record]
                    record.lineage = lineage([ancestor.id for ancestor in record.chain])
                    record.nested = (
                        {**record.payload, "parent": parent.nested}
                        if parent
                        else record.payload
                    )
                emitted += frontier
                latest.update((record.id, record) for record in frontier)
                frontier = sorted(
                    (
                        child
                        for record in frontier
                        for child in pending.pop(record.id, [])
                    ),
                    key=lambda r: r.seq,
                )
        return emitted

    @cached_property
    def links(self):
        return [
            SimpleNamespace(product=product, pos=pos, parent_id=parent_id)
            for product in self.products
            for pos, parent_id in enumerate(product.parent_ids)
        ]

    @cached_property
    def changes(self):
        """The join changelog as ``(kind, link, node record or None, seq)``, built by replaying both inputs in order."""
        events = [(record.resolved_seq, 0, record) for record in self.resolved]
        events += [(link.product.seq, 1, link) for link in self.links]
        records = defaultdict(list)
        links = defaultdict(list)
        changes = []
        for seq, is_link, item in sorted(events, key=lambda event: event[:2]):
            if is_link:
                changes += [
                    ("+I", item, record, seq)
                    for record in records[item.parent_id] or [None]
                ]
                links[item.parent_id].append(item)
                continue
            if not records[item.id]:
                changes += [("-D", link, None, seq) for link in links[item.id]]
            changes += [("+I", link, item, seq) for link in links[item.id]]
            records[item.id].append(item)
        return changes

    @cached_property
    def stored_nodes(self):
        return {
            row.node_id: self._with_payload(row) for row in self.rows("stored_nodes")
        }

    @cached_property
    def stored_products(self):
        return {
            row.product_id: self._with_payload(row)
            for row in self.rows("stored_products")
        }

    @staticmethod
    def _with_payload(row):
        row.payload = parse_object(row.doc) or {}
        return row

    @cached_property
    def parents(self):
        return {node_id: node.parent_id for node_id, node in self.stored_nodes.items()}

    @cached_property
    def paths(self):
        return build_root_paths(self.parents)

    def placements(self, product):
        return [
            parent_id
            for parent_id in distinct_parents(product.parent_ids)
            if parent_id in self.paths
        ]

    @cached_property
    def lines(self):
        """Click log lines sorted by line id, each with parsed fields or a rejection reason."""
        lines = sorted(self.rows("click_lines"), key=lambda line: line.line_id)
        for line in lines:
            line.reason = self._split(line)
        return lines

    @staticmethod
    def _split(line):
        if not line.raw_line:
            return "empty"
        fields = line.raw_line.split(",")
        if len(fields) < 6:
            return "few_fields"
        if not re.fullmatch("[+-]?[0-9]+", fields[5]):
            return "not_integer"
        if not -(2**31) <= int(fields[5]) < 2**31:
            return "out_of_range"
        line.fields = (*fields[:5], int(fields[5]))
        line.user, line.network, line.ip, line.country, line.site, line.time = (
            line.fields
        )
        return None

    @cached_property
    def clicks(self):
        return sorted(
            (line for line in self.lines if not line.reason),
            key=lambda c: (c.logged_at, c.line_id),
        )

    @cached_property
    def us_clicks(self):
        return [click for click in self.clicks if click.country == "US"]
