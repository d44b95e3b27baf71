"""Tests for JSON parsing and editing, compared with Python's parser on generated documents."""

from __future__ import annotations

import json
import time
from random import Random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boughline.catalog.records import decode_messages
from boughline.functions import json_text
from boughline.sources.tables import MESSAGE_SCHEMA
from tests.naive.tables import to_json_text, parse_object, get_string_field
from tests.support import make_df, message, collect_rows

TEXTS = st.sampled_from(["parent", "id", "end", "s"]) | st.text(
    's"\\{}[],: \né\U0001f9f6', max_size=5
)
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=5,
)
DOCUMENTS = st.builds(
    json.dumps,
    st.dictionaries(TEXTS, VALUES, max_size=4),
    indent=st.sampled_from([None, 1]),
    ensure_ascii=st.booleans(),
)


def evaluate_columns(spark, texts, *columns):
    return collect_rows(
        make_df(spark, [(text,) for text in texts], "text string").select(*columns)
    )


# Each example runs a Spark job, so batch many documents per example and disable shrinking.
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(DOCUMENTS, min_size=50, max_size=50))
def test_reading_and_setting_keys_matches_python_json(spark, texts):
    id_col = json_text.read_exact_fields("text", "id")["id"]
    results = evaluate_columns(
        spark,
        texts,
        json_text.as_text(id_col).alias("id"),
        json_text.as_string(id_col).alias("string"),
        json_text.has_key("text", "parent").alias("has_parent"),
        json_text.read_members("text")["key"].alias("keys"),
        json_text.set_key("text", "parent", json_text.quote("text")).alias("edited"),
    )
    for text, (id_text, id_string, has_parent, keys, edited) in zip(
        texts, results, strict=True
    ):
        payload = json.loads(text)
        assert (id_text, id_string) == (
            to_json_text(payload.get("id")),
            get_string_field(payload, "id"),
        )
        assert (has_parent, sorted(keys)) == ("parent" in payload, sorted(payload))
        assert json.loads(edited) == {**payload, "parent": text}
        assert [key for key, _ in json.loads(edited, object_pairs_hook=list)].count(
            "parent"
        ) == 1


@pytest.mark.parametrize("read", [json_text.read_fields, json_text.read_exact_fields])
def test_validation_matches_python_json_on_corrupted_documents(spark, read):
    # Synthetic corruption: delete, insert or replace one or two characters of a valid document.
    rng, texts = Random(3), []
    for _ in range(4000):
        text = '{"id":"a\\"b", "end":[1,-2.5e3,{"x":null}],"s":true}'
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"\"'\\{}[],:0e \n"])
                + text[pos + rng.randrange(2) :]
            )
        texts.append(text)
    results = evaluate_columns(
        spark, texts, read("text", "id", "end").isNotNull().alias("valid")
    )
    assert [
        text
        for text, (is_valid,) in zip(texts, results, strict=True)
        if is_valid != (parse_object(text) is not None)
    ] == []


@pytest.mark.parametrize(
    ("text", "edited"),
    [
        (" { } ", '{"parent":0}'),
        ('{"parent":[1,2]}', '{"parent":0}'),
        (
            '{"a":1.10,"parent":{},"b":1e999,"a":"\\ud800"}',
            '{"a":1.10,"b":1e999,"a":"\\ud800","parent":0}',
        ),
        (
            '{"pare\\u006Et":1,"in":{"parent":2},"parent":3}',
            '{"in":{"parent":2},"parent":0}',
        ),
    ],
)
def test_set_key_preserves_other_members_verbatim(spark, text, edited):
    assert evaluate_columns(
        spark, [text], json_text.set_key("text", "parent", F.lit("0")).alias("edited")
    ) == [(edited,)]


def test_set_keys_updates_multiple_keys(spark):
    text = '{ "b" : [{"a":1}] ,"x":"\\"a\\":", "a":{"b":[]},\n"y":[] , "b":2 }'
    edited = json_text.set_keys("text", {"a": F.lit("1"), "b": F.lit(None)}).alias(
        "edited"
    )
    assert evaluate_columns(spark, [text], edited) == [
        ('{"x":"\\"a\\":",\n"y":[],"a":1,"b":null}',)
    ]


def test_set_key_scales_linearly_with_document_size(spark):
    def time_set_key(num_keys):
        payload = {"id": "é", **{f"key{i}": i for i in range(num_keys)}}
        start_time = time.perf_counter()
        ((edited,),) = evaluate_columns(
            spark,
            [json.dumps(payload)],
            json_text.set_key("text", "id", F.lit("0")).alias("set"),
        )
        assert json.loads(edited) == payload | {"id": 0}
        return time.perf_counter() - start_time

    small_doc_seconds, large_doc_seconds = (
        min(time_set_key(num_keys) for _ in range(3)) for num_keys in (20_000, 80_000)
    )
    assert large_doc_seconds < 8 * small_doc_seconds


def test_numeric_ids_are_preserved_verbatim_in_all_id_fields(spark):
    numbers = [
        "1234567890123456789.1",
        "1234567890123456789.2",
        "1e999",
        "-12345678.5",
        "1.50",
        "1E+2",
        "7",
    ]
    texts = [
        f'{{"s":"1.5,","id": {n} ,"parentId":{n},"parentIds":[{n}, "{n}",{{"n":[{n}]}}]}}'
        for n in numbers
    ]
    messages_df = make_df(
        spark, map(message, range(len(texts)), texts), MESSAGE_SCHEMA
    ).selectExpr("*", "'products' topic")
    actual = collect_rows(
        decode_messages(messages_df).select("id", "parent_id", "parent_ids")
    )
    assert actual == [(n, n, [n, n, f'{{"n":[{n}]}}']) for n in numbers]


def test_supports_nesting_beyond_default_parser_depth_limit(spark):
    text = '{"deep":' + "[" * 5000 + "]" * 5000 + ',"id":"a"}'
    columns = {
        "id": json_text.as_text(json_text.read_fields("text", "id", "deep")["id"]),
        "has_deep": json_text.has_key("text", "deep"),
        "has_other": json_text.has_key("text", "other"),
        "keys": F.sort_array(json_text.read_members("text")["key"]),
    }
    actual = evaluate_columns(
        spark, [text], *(column.alias(name) for name, column in columns.items())
    )
    assert actual == [("a", True, False, ["deep", "id"])]


def test_split_nested_handles_any_key_position_and_sibling_members(spark):
    text = '{"up":{"x":0},"top" : {"a":[{"up":{}}],"\\"up":{},"\\u0075p":{"top":{},"s":"}"},"z":1},"y":2}\n'
    assert evaluate_columns(
        spark, [text], json_text.split_nested("text", "top", "up").alias("pieces")
    )[0][0] == [
        '{"up":{"x":0},"top" : {},"y":2}',
        '{"a":[{"up":{}}],"\\"up":{},"\\u0075p":{},"z":1}',
        '{"top":{},"s":"}"}',
    ]


def test_open_at_key_rejects_key_that_needs_escaping(spark):
    with pytest.raises(ValueError, match="ASCII"):
        json_text.open_at_key("text", 'a"b')


def test_read_chain_matches_per_level_parsing_and_uses_fast_path_for_simple_chains(
    spark,
):
    def make_nested_doc(depth, innermost):
        return (
            '{"id":"p","parents":'
            + '{"id":7,"name":"3D \\u00e9","parent":' * depth
            + innermost
            + "}" * (depth + 1)
        )

    def decode_chain(chain):
        return F.transform(
            chain,
            lambda x: F.array(
                json_text.as_text(x["id"]), json_text.as_string(x["name"])
            ),
        )

    values = [
        "7",
        "-0",
        "1.50",
        "1e2",
        "1e999",
        "true",
        "null",
        "[1.0]",
        "{}",
        "9" * 30,
    ]
    values += [*map(json.dumps, values), '""']
    simple_docs = [make_nested_doc(depth, '{"id":"root"}') for depth in (0, 3, 11)] + [
        make_nested_doc(0, "null")
    ]
    edge_case_docs = [
        make_nested_doc(1, f'{{"{key}":{value}}}')
        for key in ("id", "name", "parent")
        for value in values
    ]
    docs_df = make_df(
        spark,
        [
            (text,)
            for text in (*simple_docs, *edge_case_docs, make_nested_doc(12, "{}"))
        ],
        "text string",
    )
    chain_args = "text", "parents", "parent", ["id"], ["name"]
    levels = json_text.split_nested(*chain_args[:3])
    result = docs_df.select(
        "text",
        json_text._read_chain_fast_path(*chain_args).isNotNull(),
        decode_chain(json_text.read_chain(*chain_args)),
        decode_chain(
            F.transform(
                levels, lambda level: json_text.read_exact_fields(level, "id", "name")
            )
        ),
    )
    for text, used_fast_path, actual, expected in collect_rows(result):
        assert actual == expected, text
        assert used_fast_path or text not in simple_docs
