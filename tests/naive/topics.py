"""Reference implementations of the message topic queries."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, groupby
from statistics import fmean

from tests.naive.tables import (
    distinct_parents,
    floor_time,
    group_by,
    lineage,
    build_root_paths,
    get_string_field,
)

_JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def json_decode(t):
    return [(m.topic, m.seq, None if m.reason else m.doc, m.reason) for m in t.messages]


def topic_source(t):
    return [
        (m.topic, m.seq, m.topic_partition, m.topic_offset, m.sent_at, _size(m))
        for m in t.messages
    ]


def node_extract(t):
    return [
        (n.seq, n.sent_at, n.id, n.parent_id, n.parent_id is None, n.doc)
        for n in t.nodes
    ]


def product_explode(t):
    for link in t.links:
        product = link.product
        yield product.seq, link.pos, product.id, link.parent_id, len(
            product.parent_ids
        ), product.doc


def message_quarantine(t):
    return [
        (m.topic, m.seq, m.topic_partition, m.topic_offset, m.reason, _size(m))
        for m in t.messages
        if m.reason
    ]


def _size(message):
    return None if message.msg_value is None else len(message.msg_value)


def topic_offset_audit(t):
    by_offset = sorted(t.messages, key=lambda m: m.topic_offset)
    for key, messages in group_by(
        by_offset, lambda m: (m.topic, m.topic_partition)
    ).items():
        first_offset = messages[0].topic_offset
        next_offset = messages[-1].topic_offset + 1
        times = [m.sent_at for m in messages]
        out_of_order = sum(
            time < max_time
            for time, max_time in zip(times, accumulate(times, max), strict=True)
        )
        nulls = sum(m.msg_value is None for m in messages)
        yield *key, len(
            messages
        ), first_offset, next_offset, next_offset - first_offset - len(
            messages
        ), nulls, out_of_order


def payload_key_profile(t):
    for topic, records in (("nodes", t.nodes), ("products", t.products)):
        key_seqs = defaultdict(list)
        for record in records:
            for key, value in record.payload.items():
                key_seqs[key, _JSON_TYPES.get(type(value), "number")].append(record.seq)
        yield from (
            (topic, *key, len(seqs), len(seqs) / len(records), min(seqs))
            for key, seqs in key_seqs.items()
        )


def hierarchy_versions(t):
    return [
        (r.seq, r.id, r.parent_id, r.resolved_seq, r.parent_seq, len(r.chain) - 1)
        for r in t.resolved
    ]


def stream_resolve(t):
    return [(r.seq, r.id, r.resolved_seq, r.parent_seq, r.lineage) for r in t.resolved]


def hierarchy_pending(t):
    emitted_seqs = {r.seq for r in t.resolved}
    emitted_ids = {r.id for r in t.resolved}
    sent_ids = {n.id for n in t.nodes}
    for node in t.nodes:
        if node.seq not in emitted_seqs:
            reason = (
                "parent_pending" if node.parent_id in sent_ids else "parent_unknown"
            )
            yield node.seq, node.id, node.parent_id, node.sent_at, reason, node.id in emitted_ids


def hierarchy_lineage(t):
    for record in t.resolved:
        display = "null"
        for ancestor in record.chain:
            display = f"[{ancestor.id} : {'null' if ancestor.parent_id is None else ancestor.parent_id} : {display}]"
        yield record.seq, record.id, record.chain[0].id, len(
            record.chain
        ) - 1, record.lineage, display


def hierarchy_stale_chains(t):
    latest = {record.id: record for record in t.resolved}
    for record in latest.values():
        stale = [
            (n.id, distance)
            for distance, n in enumerate(reversed(record.chain))
            if latest[n.id] is not n
        ]
        if stale:
            yield record.id, record.seq, len(stale), *stale[0]


def stream_pending_alerts(t):
    stream_time = dict(
        zip(
            (n.seq for n in t.nodes),
            accumulate((n.sent_at for n in t.nodes), max),
            strict=True,
        )
    )
    resolved_seqs = {record.seq: record.resolved_seq for record in t.resolved}
    for node in t.nodes:
        if stream_time[resolved_seqs.get(node.seq, t.nodes[-1].seq)] - stream_time[
            node.seq
        ] > timedelta(hours=1):
            yield node.seq, node.id, node.parent_id, stream_time[
                node.seq
            ], resolved_seqs.get(node.seq)


def stream_latest_ttl(t):
    stream_time = max((node.sent_at for node in t.nodes), default=None)
    entries = [
        (n.id, n.seq, n.parent_id, n.doc, n.sent_at + timedelta(days=1))
        for n in _latest_by_id(t.nodes).values()
    ]
    return [entry for entry in entries if stream_time < entry[-1]]


def _latest_by_id(records):
    return {record.id: record for record in records}


def node_parent_history(t):
    for node_id, records in group_by(t.nodes, lambda n: n.id).items():
        periods = [
            list(period) for _, period in groupby(records, lambda n: n.parent_id)
        ]
        for version, period in enumerate(periods, 1):
            to_seq = periods[version][0].seq if version < len(periods) else None
            yield node_id, version, period[0].parent_id, period[0].seq, to_seq, period[
                0
            ].sent_at, len(period)


def hierarchy_daily_snapshots(t):
    for day in {node.sent_at.date() for node in t.nodes}:
        snapshot = _latest_by_id(node for node in t.nodes if node.sent_at.date() <= day)
        paths = build_root_paths(
            {node_id: node.parent_id for node_id, node in snapshot.items()}
        )
        yield from (
            (day, n.id, n.seq, n.parent_id, *_tree_position(paths.get(n.id))[:2])
            for n in snapshot.values()
        )


def _tree_position(path):
    return (path[0], len(path) - 1, lineage(path)) if path else (None, None, None)


def node_upsert(t):
    rows = {
        key: (key, n.parent_id, n.doc, n.written_at, None, "kept")
        for key, n in t.stored_nodes.items()
    }
    for n in t.nodes:
        rows[n.id] = (
            n.id,
            n.parent_id,
            n.doc,
            n.sent_at,
            n.seq,
            "updated" if n.id in t.stored_nodes else "inserted",
        )
    return rows.values()


def _merged_parents(t):
    return t.parents | {node.id: node.parent_id for node in t.nodes}


def stream_current_tree(t):
    parents = _merged_parents(t)
    paths = build_root_paths(parents)
    return [
        (node, parent, *_tree_position(paths.get(node)))
        for node, parent in parents.items()
    ]


def hierarchy_refresh(t):
    parents = _merged_parents(t)
    paths = build_root_paths(parents)
    for node, parent in parents.items():
        old, new = t.paths.get(node), paths.get(node)
        if old != new:
            action = "moved" if old and new else "attached" if new else "detached"
            yield node, action, lineage(old), lineage(
                new
            ), node in t.parents and t.parents[node] == parent


def enrich_refresh(t):
    def build_link_paths(parent_lists, paths):
        return {
            (product, p): paths.get(p)
            for product, ids in parent_lists.items()
            for p in distinct_parents(ids)
        }

    parent_lists = {
        product_id: product.parent_ids
        for product_id, product in t.stored_products.items()
    }
    old = build_link_paths(parent_lists, t.paths)
    new = build_link_paths(
        parent_lists | {product.id: product.parent_ids for product in t.products},
        build_root_paths(_merged_parents(t)),
    )
    for pair in old | new:
        action = (
            "added" if pair not in old else "removed" if pair not in new else "changed"
        )
        if action != "changed" or old[pair] != new[pair]:
            yield *pair, action, lineage(old.get(pair)), lineage(new.get(pair))


def product_link_changes(t):
    current = defaultdict(set)
    for product in t.products:
        parents = set(distinct_parents(product.parent_ids))
        for parent in parents ^ current[product.id]:
            yield product.seq, parent, product.id, (
                "added" if parent in parents else "removed"
            )
        current[product.id] = parents


def stream_product_upsert(t):
    rows = {
        key: (key, len(p.parent_ids or []), p.doc, p.written_at, None)
        for key, p in t.stored_products.items()
    }
    return (
        rows
        | {p.id: (p.id, len(p.parent_ids), p.doc, p.sent_at, p.seq) for p in t.products}
    ).values()


def stream_node_product_counts(t):
    all_time = Counter(
        parent
        for _, parent in {(k.product.id, k.parent_id) for k in t.links}
        if parent is not None
    )
    current = Counter(
        parent
        for product in _latest_by_id(t.products).values()
        for parent in distinct_parents(product.parent_ids)
    )
    return [
        (parent, current[parent], count - current[parent])
        for parent, count in all_time.items()
    ]


def stream_static_enrich(t):
    return [
        (
            k.product.seq,
            k.pos,
            k.product.id,
            k.parent_id,
            *_tree_position(t.paths.get(k.parent_id)),
        )
        for k in t.links
    ]


def _pair_row(link, record):
    return (
        link.product.seq,
        link.pos,
        record and record.seq,
        link.product.id,
        link.parent_id,
    )


def _message_row(link, record):
    message = {**link.product.payload, "parents": record and record.nested}
    return *_pair_row(link, record), record and record.lineage, message


def _final_pairs(t):
    records = group_by(t.resolved, lambda record: record.id)
    return [
        (link, record)
        for link in t.links
        for record in records.get(link.parent_id, [None])
    ]


def join_changelog(t):
    return [
        (kind, *_pair_row(link, record), seq) for kind, link, record, seq in t.changes
    ]


def changelog_inserts(t):
    return [
        (seq, *_message_row(link, record))
        for kind, link, record, seq in t.changes
        if kind == "+I"
    ]


def enrich_stream_job(t):
    return [row[1:] for row in changelog_inserts(t)]


stream_left_join = join_changelog
enrich_restart_job = enrich_stream_job


def enrich_batch_job(t):
    return [_message_row(link, record) for link, record in _final_pairs(t)]


def join_project(t):
    for link, record in _final_pairs(t):
        yield *_pair_row(
            link, record
        ), link.product.parent_ids, link.product.doc, record and record.nested


def published_unnest(t):
    for link, record in _final_pairs(t):
        for hop, ancestor in enumerate(reversed(record.chain) if record else []):
            yield *_pair_row(link, record)[
                :3
            ], hop, link.product.id, ancestor.id, get_string_field(
                ancestor.payload, "name"
            )


def published_latest(t):
    published = defaultdict(list)
    for kind, link, record, seq in t.changes:
        if kind == "+I" and link.parent_id is not None:
            published[link.product.id, link.parent_id].append(
                (seq, link.product.seq, record and record.seq)
            )
    for pair, messages in published.items():
        latest = max(messages, key=lambda m: (*m[:2], m[2] is not None, m[2] or 0))
        yield *pair, *latest, len(messages), sum(
            node_seq is None for *_, node_seq in messages
        )


def published_fan_out(t):
    published = group_by(
        (change for change in t.changes if change[0] == "+I"),
        lambda change: change[1].parent_id,
    )
    for parent_id, messages in published.items():
        matched = [(id(link), record.seq) for _, link, record, _ in messages if record]
        links = {id(link) for _, link, _, _ in messages}
        versions = {seq for _, seq in matched}
        republished_count = len(matched) - len(dict(matched))
        yield parent_id, len(versions), len(links), len(messages) - len(
            matched
        ), republished_count, len(messages)


def correction_delay_hourly(t):
    sent_at = {node.seq: node.sent_at for node in t.nodes}
    first_resolved = {record.id: record.resolved_seq for record in reversed(t.resolved)}
    for hour, links in group_by(
        t.links, lambda link: floor_time(link.product.sent_at, 3600)
    ).items():
        matched = [
            (first_resolved[link.parent_id], link.product)
            for link in links
            if link.parent_id in first_resolved
        ]
        delays = [
            max((sent_at[seq] - p.sent_at).total_seconds(), 0.0)
            for seq, p in matched
            if seq > p.seq
        ]
        summary = (fmean(delays), max(delays)) if delays else (None, None)
        yield hour, len(matched) - len(delays), len(delays), len(links) - len(
            matched
        ), *summary
