"""Reference implementations of the stored catalog queries."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

from tests.naive.tables import (
    distinct_parents,
    group_by,
    is_number,
    lineage,
    build_root_paths,
    get_string_field,
    walk_to_root,
)


def hierarchy_resolve(t):
    return [
        (node, t.parents[node], path[0], len(path) - 1, lineage(path))
        for node, path in t.paths.items()
    ]


def _build_nested_doc(t, node):
    nested = None
    for ancestor in t.paths.get(node, []):
        payload = t.stored_nodes[ancestor].payload
        nested = payload if nested is None else {**payload, "parent": nested}
    return nested


def _get_node_string(t, node, key):
    return None if node is None else get_string_field(t.stored_nodes[node].payload, key)


def _subtrees(t):
    subtrees = defaultdict(list)
    for node, path in t.paths.items():
        for ancestor in path:
            subtrees[ancestor].append(node)
    return subtrees


def hierarchy_nest(t):
    for node, path in t.paths.items():
        yield node, len(path) - 1, _get_node_string(
            t, t.parents[node], "name"
        ), _get_node_string(t, path[0], "name"), _build_nested_doc(t, node)


def node_replay_export(t):
    for seq, node in enumerate(
        sorted(t.paths, key=lambda node: (len(t.paths[node]), node)), 1
    ):
        message = {
            **t.stored_nodes[node].payload,
            "id": node,
            "parentId": t.parents[node],
        }
        yield node, t.parents[node], len(t.paths[node]) - 1, seq, message


def json_encode(t):
    return [
        (key, {**p.payload, "id": key, "parentIds": p.parent_ids})
        for key, p in t.stored_products.items()
    ]


def hierarchy_closure(t):
    return [
        (ancestor, node, len(path) - 1 - depth, depth)
        for node, path in t.paths.items()
        for depth, ancestor in enumerate(path)
    ]


def hierarchy_subtree_sizes(t):
    child_counts = Counter(t.parents.values())
    for node, subtree in _subtrees(t).items():
        height = max(len(t.paths[member]) for member in subtree) - len(t.paths[node])
        yield node, child_counts[node], len(subtree) - 1, sum(
            not child_counts[member] for member in subtree
        ), height


def hierarchy_level_table(t):
    parents = set(t.parents.values())
    for node, path in t.paths.items():
        labels = [
            (
                ancestor
                if (name := _get_node_string(t, ancestor, "name")) is None
                else name
            )
            for ancestor in path
        ]
        yield node, len(path) - 1, *[*path, *[None] * 5][
            :5
        ], node not in parents, " / ".join(labels)


def hierarchy_inherited_values(t):
    for node, path in t.paths.items():
        source = next(
            (
                ancestor
                for ancestor in reversed(path)
                if _get_node_string(t, ancestor, "taxCode") is not None
            ),
            None,
        )
        visible = all(
            t.stored_nodes[ancestor].payload.get("active") is not False
            for ancestor in path
        )
        yield node, _get_node_string(t, source, "taxCode"), source, visible


def hierarchy_preorder_ranges(t):
    subtrees = _subtrees(t)
    for root, paths in group_by(sorted(t.paths.values()), lambda path: path[0]).items():
        yield from (
            (p[-1], root, index, index + len(subtrees[p[-1]]) - 1)
            for index, p in enumerate(paths, 1)
        )


def hierarchy_cycles(t):
    for node in t.parents:
        visited, stop_id = walk_to_root(t.parents, node)
        if stop_id in visited:
            cycle = visited[visited.index(stop_id) :]
            yield node, min(cycle), len(cycle), visited.index(stop_id)


def _missing_parent_ids(t):
    referenced_ids = [
        *t.parents.values(),
        *(parent for p in t.stored_products.values() for parent in p.parent_ids or []),
    ]
    return [
        parent for parent in distinct_parents(referenced_ids) if parent not in t.parents
    ]


def hierarchy_missing_parents(t):
    by_stop_id = group_by(t.parents, lambda node: walk_to_root(t.parents, node)[1])
    for missing in _missing_parent_ids(t):
        unresolved_ids = {missing, *by_stop_id[missing]}
        product_count = sum(
            not unresolved_ids.isdisjoint(p.parent_ids or [])
            for p in t.stored_products.values()
        )
        yield missing, sum(
            t.parents[node] == missing for node in by_stop_id[missing]
        ), len(by_stop_id[missing]), product_count


def _one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y),
        min(len(a), len(b)),
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] in (b, b[1:]) or a == b[1:]


def missing_parent_matches(t):
    def normalize_id(text):
        return re.sub("[A-Z]", lambda match: match[0].lower(), text.strip(" "))

    node_keys = [(node, normalize_id(node)) for node in t.parents]
    for missing in _missing_parent_ids(t):
        lookup_key = normalize_id(missing)
        candidates = [
            (int(key != lookup_key), node)
            for node, key in node_keys
            if _one_edit_apart(lookup_key, key)
        ]
        yield missing, len(candidates), *min(candidates, default=(None, None))[::-1]


def hierarchy_repair_preview(t):
    unique_matches = {
        missing: match
        for missing, count, match, _ in missing_parent_matches(t)
        if count == 1
    }
    parents = {
        node: unique_matches.get(parent, parent) for node, parent in t.parents.items()
    }
    for node, path in build_root_paths(parents).items():
        if node not in t.paths:
            yield node, parents[node], path[0], sum(
                t.parents[ancestor] in unique_matches for ancestor in path
            ), lineage(path)


def product_left_join(t):
    for product_id, product in t.stored_products.items():
        for pos, parent_id in enumerate(product.parent_ids or []):
            path = t.paths.get(parent_id)
            message = {**product.payload, "parents": _build_nested_doc(t, parent_id)}
            yield product_id, pos, parent_id, path and path[0], lineage(path), message


def topic_sink(t):
    return [
        (product_id, pos, message)
        for product_id, pos, *_, message in product_left_join(t)
    ]


def product_embed(t):
    for link in t.links:
        message = {
            **link.product.payload,
            "parents": _build_nested_doc(t, link.parent_id),
        }
        yield link.product.seq, link.pos, link.product.id, link.parent_id, message


def product_parents_document(t):
    for product_id, product in t.stored_products.items():
        placements = t.placements(product)
        message = {
            **product.payload,
            "parents": [_build_nested_doc(t, node) for node in placements],
        }
        yield product_id, len(placements), " | ".join(
            lineage(t.paths[node]) for node in placements
        ), message


def product_ancestor_facets(t):
    for product_id, product in t.stored_products.items():
        by_ancestor = defaultdict(list)
        for node in t.placements(product):
            for distance, ancestor in enumerate(reversed(t.paths[node])):
                by_ancestor[ancestor].append(distance)
        yield from (
            (product_id, ancestor, min(distances), len(distances))
            for ancestor, distances in by_ancestor.items()
        )


def node_product_rollup(t):
    direct_products = defaultdict(set)
    for product_id, product in t.stored_products.items():
        for node in t.placements(product):
            direct_products[node].add(product_id)
    for node, subtree in _subtrees(t).items():
        products = set().union(*(direct_products[member] for member in subtree))
        prices = [
            float(price)
            for p in products
            if is_number(price := t.stored_products[p].payload.get("price"))
        ]
        summary = (
            (min(prices), max(prices), fmean(prices)) if prices else (None, None, None)
        )
        yield node, len(direct_products[node]), len(products), len(prices), *summary


def product_common_ancestor(t):
    for product_id, product in t.stored_products.items():
        for root, paths in group_by(
            (t.paths[node] for node in t.placements(product)), lambda path: path[0]
        ).items():
            common_ancestors = [
                node for node in paths[0] if all(node in path for path in paths)
            ]
            yield product_id, root, len(paths), common_ancestors[-1], len(
                common_ancestors
            ) - 1


def product_redundant_links(t):
    for product_id, product in t.stored_products.items():
        parent_ids = product.parent_ids or []
        for pos, parent_id in enumerate(parent_ids):
            descendant_positions = [
                i
                for i, node in enumerate(parent_ids)
                if parent_id in t.paths.get(node, [])[:-1]
            ]
            if parent_id is not None and parent_id in parent_ids[:pos]:
                yield product_id, pos, parent_id, "repeat", parent_ids.index(parent_id)
            elif descendant_positions:
                yield product_id, pos, parent_id, "ancestor", descendant_positions[0]


def unplaced_products(t):
    for product_id, product in t.stored_products.items():
        if not t.placements(product):
            parent_ids = distinct_parents(product.parent_ids)
            pending_count = sum(parent_id in t.parents for parent_id in parent_ids)
            reason = (
                "waiting"
                if pending_count
                else "unknown" if parent_ids else "no_parents"
            )
            yield product_id, reason, pending_count, len(parent_ids) - pending_count


def node_pair_overlap(t):
    parent_lists = [
        sorted(distinct_parents(product.parent_ids))
        for product in t.stored_products.values()
    ]
    sizes = Counter(node for nodes in parent_lists for node in nodes)
    for (a, b), overlap in Counter(
        pair for nodes in parent_lists for pair in combinations(nodes, 2)
    ).items():
        if overlap > 1:
            yield a, b, overlap, sizes[a], sizes[b], overlap / (
                sizes[a] + sizes[b] - overlap
            )


def node_click_rollup(t):
    by_site = group_by(t.us_clicks, lambda click: click.site)
    for node, subtree in _subtrees(t).items():
        sites = {_get_node_string(t, member, "website") for member in subtree} - {None}
        users = [click.user for site in sites for click in by_site[site]]
        if sites:
            yield node, len(sites), len(users), len(set(users))
