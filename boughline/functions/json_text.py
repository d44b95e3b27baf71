"""Parse and edit schemaless JSON objects stored as strings.

Payloads remain strings end to end, because a fixed schema would drop unknown keys and the variant
type would normalize numbers and reject duplicate keys.

Parsing uses Spark's built-in JSON parser. It returns the same text for ``7`` and ``"7"``, so every
string in the document is first prefixed with ``s``. The result is a *tagged value*: a string whose
first character identifies its JSON type, or null for a JSON null or a missing key. The ``as_...``
functions convert a tagged value to a regular column. The parser also converts floating-point
literals to doubles, so when their exact digits matter they are encoded as strings prefixed with ``n``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from boughline.functions.evaluation import let

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}

# Regexes for tokenizing JSON. String literals are consumed whole, so delimiters inside them are ignored.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_UP_TO_PUNCTUATION = rf'(?:"{_STRING_CONTENT}"|[^"\[\]{{}},]++)*+[\[\]{{}},]'
_UP_TO_BRACE = rf'(?:"{_STRING_CONTENT}"|[^"{{}}]++)*+[{{}}]'
_CONTAINER_MEMBER = rf'(?s)\A("{_STRING_CONTENT}"\s*:\s*[\[{{]).*(.)\z'
_UP_TO_FRACTION = rf'\G((?:"{_STRING_CONTENT}"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'
_NUMBER_VALUE = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
_WHITE_SPACE = " \t\r\n"

# Match untagged values that the parser may have rewritten, and those that may not be JSON strings.
_MAYBE_REWRITTEN = r'\A(?:["\[{]|(?:-0|-?Infinity|-?[0-9]+[.eE][0-9eE+-]+)\z)'
_MAYBE_NON_STRING = rf"{_MAYBE_REWRITTEN}|\A(?:true|false|-?[0-9]+)\z"
_FAST_PATH_MAX_DEPTH = 12


def read_fields(text: Column | str, *keys: str) -> Column:
    """Return a struct of tagged values for the given top-level keys, keeping the last value of a duplicate key.

    The struct is null unless ``text`` is exactly one strictly valid JSON object.
    """
    return _read_fields(text, keys, exact_numbers=False)


def read_exact_fields(text: Column | str, *keys: str) -> Column:
    """Like :func:`read_fields`, but preserve the original digits of numbers, for use with :func:`as_text`.

    A document is reparsed only if a requested value may contain a floating-point number.
    """

    def reparse_if_lossy(fields: Column) -> Column:
        non_strings = F.concat_ws(
            "", *(F.when(~fields[key].startswith("s"), fields[key]) for key in keys)
        )
        exact_fields = _read_fields(text, keys, exact_numbers=True)
        return F.when(
            non_strings.contains(".") | non_strings.contains("Infinity"), exact_fields
        ).otherwise(fields)

    return let(read_fields(text, *keys), reparse_if_lossy)


def read_members(text: Column | str) -> Column:
    """Return every distinct top-level ``key`` of a valid object with its last tagged ``value``."""

    def deduplicate_by_key(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries,
            lambda entry, index: F.array_position(keys, entry["key"]) == index + 1,
        )
        return F.when(F.array_distinct(keys) == keys, entries).otherwise(deduplicated)

    members = let(F.reverse(F.map_entries(_as_map(text))), deduplicate_by_key)
    return F.transform(
        members, lambda member: member.withField("key", as_string(member["key"]))
    )


def has_key(text: Column | str, key: str) -> Column:
    """Return whether a valid object contains the top-level key, even if its value is null."""
    return F.map_contains_key(_as_map(text), *_tag_keys([key]))


def type_name(value: Column) -> Column:
    """Return the JSON type name of a tagged value."""
    tag = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(tag == "s", "string")
        .when(tag == "{", "object")
        .when(tag == "[", "array")
        .when(tag.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return the decoded content of a JSON string, or null for any other value."""
    return F.when(value.startswith("s"), F.substr(value, F.lit(2)))


def as_text(value: Column) -> Column:
    """Return a string's decoded content or any other value's compact JSON, so ``7`` equals ``"7"``."""
    untagged = F.regexp_replace(
        value, f'(")s({_STRING_CONTENT}")|"n([^"]*+)"', "$1$2$3"
    )
    return F.when(
        F.substring(value, 1, 1).isin("s", "n"), F.substr(value, F.lit(2))
    ).otherwise(untagged)


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other value, including numeric strings."""
    return value.try_cast("double")


def as_boolean(value: Column) -> Column:
    """Return a JSON boolean, or null for any other value."""
    return F.when(value.isin("true", "false"), value == "true")


def as_text_list(value: Column) -> Column:
    """Return the elements of a JSON array as text, or null for any other value."""
    return F.when(
        value.startswith("["),
        F.transform(F.from_json(value, "array<string>", _STRICT_JSON_OPTIONS), as_text),
    )


def read_chain(
    document: Column | str,
    first_key: str,
    next_key: str,
    texts: Sequence[str],
    strings: Sequence[str],
) -> Column:
    """Extract the given keys from each nesting level, as defined by :func:`split_nested`.

    ``texts`` lists the keys to decode with :func:`as_text`, and ``strings`` those for :func:`as_string`.
    Most documents need a single parse. Those the fast path cannot handle are split and parsed level by level.
    """
    levels = split_nested(document, first_key, next_key)
    fallback = F.transform(
        levels, lambda level: read_exact_fields(level, *texts, *strings)
    )
    return F.coalesce(
        _read_chain_fast_path(document, first_key, next_key, texts, strings), fallback
    )


def split_nested(document: Column | str, first_key: str, next_key: str) -> Column:
    """Split a valid object into levels: the root, the object under ``first_key``, then each under ``next_key``.

    Each level keeps its original text, with ``{}`` in place of the next level. The text is tokenized
    on braces and scanned once, so unlike a parser this has no nesting depth limit.
    """

    def ends_with_key(token: Column, key: str) -> Column:
        return token.rlike(rf"(?<!\\){_key_pattern(key)}\s*\{{\z")

    def make_state(
        text: Column, off_chain_depth: Column, stack: Column, completed: Column
    ) -> Column:
        return F.struct(
            text.alias("text"),
            off_chain_depth.alias("aside"),
            stack.alias("suspended"),
            completed.alias("done"),
        )

    def consume_token(acc: Column, token: Column) -> Column:
        text = F.concat(acc["text"], token)
        off_chain_depth = acc["aside"]
        stack = acc["suspended"]
        completed = acc["done"]
        depth = F.size(stack)
        closes_object = token.endswith("}")
        opens_next = F.when(depth == 0, ends_with_key(token, first_key)).otherwise(
            ends_with_key(token, next_key)
        )
        pushed_state = make_state(
            F.lit("{"),
            off_chain_depth,
            F.array_prepend(stack, F.concat(text, F.lit("}"))),
            completed,
        )
        popped_state = make_state(
            F.get(stack, 0),
            off_chain_depth,
            F.slice(stack, 2, depth),
            F.array_prepend(completed, text),
        )
        return (
            F.when((off_chain_depth == 0) & closes_object, popped_state)
            .when((off_chain_depth == 0) & opens_next, pushed_state)
            .otherwise(
                make_state(
                    text,
                    off_chain_depth + F.when(closes_object, -1).otherwise(1),
                    stack,
                    completed,
                )
            )
        )

    # The `aside` field counts open objects outside the chain. It starts at -1 so the root's brace brings it to 0.
    empty_array = F.array().cast("array<string>")
    tokens = F.regexp_extract_all(document, F.lit(_UP_TO_BRACE), 0)
    return F.aggregate(
        tokens,
        make_state(F.lit(""), F.lit(-1), empty_array, empty_array),
        consume_token,
    )["done"]


def open_at_key(document: Column | str, key: str, *drop_keys: str) -> Column:
    """Remove ``key``, ``drop_keys`` and the closing brace from a valid object's text, and append ``"key":``.

    Appending a JSON value and ``}`` to the result sets the key. All other members are preserved verbatim.
    A document is tokenized only if it contains one of the keys.
    """
    key_pattern = "|".join(map(_key_pattern, (key, *drop_keys)))
    text = F.btrim(document, F.lit(_WHITE_SPACE))
    members = F.when(
        F.regexp(document, F.lit(key_pattern)), _members_except(document, key_pattern)
    )
    body = F.btrim(
        members.otherwise(F.substr(text, F.lit(2), F.length(text) - 2)),
        F.lit(_WHITE_SPACE),
    )
    return F.concat(
        F.lit("{"), F.btrim(F.concat(body, F.lit(f',"{key}":')), F.lit(","))
    )


def close_with_value(prefix: Column | str, value: Column | str) -> Column:
    """Append a JSON value and closing brace to the result of :func:`open_at_key`; SQL null becomes JSON null."""
    return F.concat(prefix, F.coalesce(value, F.lit("null")), F.lit("}"))


def set_key(document: Column | str, key: str, value: Column | str) -> Column:
    """Set a top-level key of a valid object to the JSON text ``value``, replacing any existing value."""
    return set_keys(document, {key: value})


def set_keys(document: Column | str, values: Mapping[str, Column | str]) -> Column:
    """Like :func:`set_key`, but set multiple keys in one scan of the document."""
    keys = list(values)
    prefix = open_at_key(document, *keys)
    for key, next_key in pairwise(keys):
        prefix = F.concat(
            prefix, F.coalesce(values[key], F.lit("null")), F.lit(f',"{next_key}":')
        )
    return close_with_value(prefix, values[keys[-1]])


def quote(text: Column | str) -> Column:
    """Serialize text as a JSON string, and SQL null as ``null``."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _read_fields(
    text: Column | str, keys: Sequence[str], exact_numbers: bool
) -> Column:
    parsed = _parse_single_object(
        text, _struct_type([*_tag_keys(keys), "end"]), exact_numbers
    )
    return parsed.cast(_struct_type([*keys, "_end"]))


def _read_chain_fast_path(
    document: Column | str,
    first_key: str,
    next_key: str,
    texts: Sequence[str],
    strings: Sequence[str],
) -> Column:
    """Parse a chain with a nested schema; return null on excess depth, a schema mismatch or an ambiguous value."""
    ambiguity_patterns = dict.fromkeys(texts, _MAYBE_REWRITTEN) | dict.fromkeys(
        strings, _MAYBE_NON_STRING
    )
    key_path = [first_key, *[next_key] * _FAST_PATH_MAX_DEPTH]
    schema = level_schema = ", ".join(f"`{key}` string" for key in ambiguity_patterns)
    for nested_key in reversed(key_path):
        schema = f"{level_schema}, `{nested_key}` struct<{schema}>"

    def tag_values(level: Column) -> Column:
        values = (
            F.concat(F.lit("s"), level[key]).alias(key) for key in ambiguity_patterns
        )
        return F.struct(*values, F.lit(None).cast("string").alias("_end"))

    def is_ambiguous(level: Column) -> Column:
        return F.array_contains(
            F.array(
                *(
                    level[key].rlike(pattern)
                    for key, pattern in ambiguity_patterns.items()
                )
            ),
            True,
        )

    def tag_if_unambiguous(levels: Column) -> Column:
        return F.when(F.exists(levels, is_ambiguous), None).otherwise(
            F.transform(levels, tag_values)
        )

    def flatten_levels(parsed: Column) -> Column:
        *levels, overflow = accumulate(
            key_path, lambda level, nested_key: level[nested_key], initial=parsed
        )
        structs = (
            F.when(
                level.isNotNull(),
                F.struct(*(level[key].alias(key) for key in ambiguity_patterns)),
            )
            for level in levels
        )
        is_complete = parsed.isNotNull() & parsed["_error"].isNull() & overflow.isNull()
        return F.when(
            is_complete, let(F.array_compact(F.array(*structs)), tag_if_unambiguous)
        )

    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_error"}
    return let(
        F.from_json(document, f"{schema}, _error string", options), flatten_levels
    )


def _parse_single_object(
    text: Column | str, object_type: str, exact_numbers: bool = False
) -> Column:
    """Parse one object and reject trailing content, which ``from_json`` alone would ignore.

    A sentinel object is appended with the untagged key ``end``, which no tagged document can contain.
    The sentinel is the second element if and only if the text holds a single value. The parser continues
    after an error inside a value it copies, so reparsing without copying distinguishes malformed JSON
    from JSON that is only deeply nested.
    """
    tagged = F.regexp_replace(text, f'"({_STRING_CONTENT}"?)', '"s$1')
    if exact_numbers:
        tagged = F.regexp_replace(tagged, _UP_TO_FRACTION + _NUMBER_VALUE, '$1"n$2"')
    wrapped = F.concat(F.lit('{"values":['), tagged, F.lit(',{"end":1}]}'))

    def parse(element_type: str) -> Column:
        schema = f"values array<{element_type}>, error string"
        return F.from_json(
            wrapped,
            schema,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
        )

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed["error"].isNull() | parse(_struct_type(["end"]))["error"].isNull()
        )
        return F.when(
            F.get(parsed["values"], 1)["end"].isNotNull() & is_valid,
            F.get(parsed["values"], 0),
        )

    return let(parse(object_type), extract_if_valid)


def _as_map(document: Column | str) -> Column:
    """Parse a valid object into a map, emptying its nested objects and arrays if any is too deep for Spark to copy."""
    emptied = F.transform(
        _split_members(document),
        lambda member: F.regexp_replace(member, _CONTAINER_MEMBER, "$1$2"),
    )
    shallow = F.concat(F.lit("{"), F.array_join(emptied, ","), F.lit("}"))
    return F.coalesce(
        *(
            _parse_single_object(text, "map<string,string>")
            for text in (document, shallow)
        )
    )


def _split_members(document: Column | str) -> Column:
    """Split a valid object on its top-level braces and commas, returning the text of each member."""

    def consume_token(acc: Column, token: Column) -> Column:
        delimiter = F.substring(token, -1, 1)
        depth = acc["depth"] + F.when(delimiter.isin("{", "["), 1).when(
            delimiter == ",", 0
        ).otherwise(-1)
        offset = acc["offset"] + F.length(token)
        is_top_level = F.greatest(acc["depth"], depth) == 1
        split_offsets = F.when(
            is_top_level, F.array_append(acc["cuts"], offset)
        ).otherwise(acc["cuts"])
        return F.struct(
            depth.alias("depth"), offset.alias("offset"), split_offsets.alias("cuts")
        )

    def extract_members(acc: Column) -> Column:
        def slice_member(start: Column, end: Column) -> Column:
            return F.btrim(
                F.substr(document, start + 1, end - start - 1), F.lit(_WHITE_SPACE)
            )

        split_offsets = acc["cuts"]
        return F.array_compact(
            F.zip_with(
                split_offsets,
                F.slice(split_offsets, 2, F.size(split_offsets)),
                slice_member,
            )
        )

    initial_state = F.expr(
        "named_struct('depth', 0, 'offset', 0, 'cuts', CAST(array() AS array<int>))"
    )
    return F.aggregate(
        F.regexp_extract_all(document, F.lit(_UP_TO_PUNCTUATION), 0),
        initial_state,
        consume_token,
        extract_members,
    )


def _members_except(document: Column | str, key_pattern: str) -> Column:
    """Return the text inside a valid object's braces, excluding members whose key matches, in a single scan.

    The ``since`` field is the index of the first retained token not yet copied, or null inside an excluded member.
    """

    def make_state(
        depth: Column, index: Column, pending_start: Column, copied: Column
    ) -> Column:
        return F.struct(
            depth.alias("depth"),
            index.alias("number"),
            pending_start.alias("since"),
            copied.alias("copied"),
        )

    def scan(tokens: Column) -> Column:
        def flush(acc: Column) -> Column:
            pending_tokens = F.slice(tokens, acc["since"], acc["number"] - acc["since"])
            return F.array_append(acc["copied"], F.array_join(pending_tokens, ""))

        def consume_token(acc: Column, token: Column) -> Column:
            delimiter = F.substring(token, -1, 1)
            is_top_level = acc["depth"] == 1
            next_index = acc["number"] + 1
            is_excluded = is_top_level & token.rlike(rf"\A\s*(?:{key_pattern})")
            resume_index = F.when(is_top_level & (delimiter == ","), next_index)
            return make_state(
                acc["depth"]
                + F.when(delimiter.isin("{", "["), 1)
                .when(delimiter == ",", 0)
                .otherwise(-1),
                next_index,
                F.coalesce(F.when(~is_excluded, acc["since"]), resume_index),
                F.when(is_excluded, flush(acc)).otherwise(acc["copied"]),
            )

        initial_state = make_state(
            F.lit(0), F.lit(1), F.lit(2), F.array().cast("array<string>")
        )
        return F.aggregate(
            tokens,
            initial_state,
            consume_token,
            lambda acc: F.array_join(flush(acc), ""),
        )

    retained_text = let(
        F.regexp_extract_all(document, F.lit(_UP_TO_PUNCTUATION), 0), scan
    )
    return F.regexp_replace(retained_text, r"[,}]\z", "")


def _key_pattern(key: str) -> str:
    """Build a regex that matches ``"key":``, with or without Unicode escapes in the key."""
    if not (key.isascii() and key.isidentifier()):
        raise ValueError(
            f"Only keys of ASCII letters, digits and underscores can be set, not {key!r}."
        )
    name_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    return rf'"{name_pattern}"\s*:'


def _tag_keys(keys: Sequence[str]) -> list[str]:
    return [f"s{key}" for key in keys]


def _struct_type(field_names: Sequence[str]) -> str:
    return f"struct<{','.join(f'`{name}`:string' for name in field_names)}>"
