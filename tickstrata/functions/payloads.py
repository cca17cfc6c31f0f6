"""Column expressions for parsing and serializing JSON tick payloads.

``from_json`` alone loses the original representation: it converts ``1709506695.570`` to scientific
notation and cannot distinguish ``"1.5"`` from ``1.5`` in a string field. Scalars are therefore tagged
before parsing: a string ``"s"`` becomes ``":s"`` and a number ``n`` becomes ``"n:"``. Each parsed value
is a *token* that preserves its JSON type and exact text. Keys are strings, so they also get the leading
colon. Nested values are encoded as raw JSON strings to avoid the parser's nesting depth limit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    ltrim,
    map_entries,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)

from tickstrata.functions.text import DECIMAL_PATTERN, is_full_match

TICK_FIELDS = ("timestamp", "price", "volume")
NON_FINITE = ("NaN", "Infinity", "-Infinity")

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR_PATTERN = (
    rf'(?s)"({_STRING_CONTENT_PATTERN})"?|({_NUMBER_PATTERN}|NaN|-?Infinity)(?!\s*+:)'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NESTED_VALUE_PATTERN = (
    rf'(?s)\A\s*+\{{(?:[^"\[{{]++|"{_STRING_CONTENT_PATTERN}")*+[\[{{]'
)
_VALID_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LEXEME_PATTERN = rf"[ \t\r\n]++|[\[\]{{}}:,]|{_VALID_STRING_PATTERN}|{_NUMBER_PATTERN}|NaN|-?Infinity|true|false|null"
# JSON grammar as a pushdown automaton: top of stack -> lexeme type -> symbols that replace the top.
# V is a value, K a key and C a colon. A and O follow an array element and an object member. v and k
# are the first value and key, which are optional because containers can be empty.
_GRAMMAR = {
    "V": {"string": "", "scalar": "", "[": "v", "{": "k"},
    "v": {"string": "A", "scalar": "A", "[": "vA", "{": "kA", "]": ""},
    "A": {",": "VA", "]": ""},
    "K": {"string": "CVO"},
    "k": {"string": "CVO", "}": ""},
    "C": {":": ""},
    "O": {",": "K", "}": ""},
}

# The format of nearly all producer messages: the three fields in order, with no escape sequences.
_CANONICAL_PAYLOAD_PATTERN = rf'\{{"timestamp": ?(?:"[0-9TZ :.+-]*+"|{_NUMBER_PATTERN}), ?"price": ?{_NUMBER_PATTERN}, ?"volume": ?{_NUMBER_PATTERN}\}}'


def is_canonical_payload(payload: Column) -> Column:
    """Return true if ``parse_canonical_tick`` can parse the payload."""
    return is_full_match(payload, _CANONICAL_PAYLOAD_PATTERN)


def _extract_canonical_values(payload: Column) -> list[Column]:
    """Extract a canonical payload's three raw values as substrings, which is much cheaper than parsing JSON."""
    timestamp = substr(substring_index(payload, ",", 1), lit(len('{"timestamp":') + 1))
    price = substring_index(substring_index(payload, ",", 2), ":", -1)
    volume = substring_index(substring_index(payload, ":", -1), "}", 1)
    return [ltrim(value) for value in (timestamp, price, volume)]


def parse_canonical_tick(payload: Column) -> dict[str, Column]:
    """Parse a canonical payload into ``ts_text``, ``price`` and ``volume`` columns."""
    timestamp, price, volume = _extract_canonical_values(payload)
    return {
        "ts_text": replace(timestamp, lit('"')),
        "price": price.try_cast("double"),
        "volume": volume.try_cast("double"),
    }


def parse_canonical_members(payload: Column) -> Column:
    """Parse a canonical payload into the same array that ``get_members`` would return."""

    def build_member(name: str, value: Column) -> Column:
        string_token = concat(lit(":"), replace(value, lit('"')))
        number_token = concat(value, lit(":"))
        token = when(value.startswith('"'), string_token).otherwise(number_token)
        return struct(lit(name).alias("name"), token.alias("token"))

    return array(*map(build_member, TICK_FIELDS, _extract_canonical_values(payload)))


def parse_tick_tokens(payload: Column) -> Column:
    """Parse any payload's tick fields, keeping the last value of a duplicate key; see ``get_single_object``."""
    fields = ", ".join(f"`:{name}`: string" for name in TICK_FIELDS)
    return _parse_tagged_json(payload, f"struct<{fields}, `end`: string>")


def parse_all_tokens(payload: Column) -> Column:
    """Parse all of a payload's top-level fields into a map; see ``get_single_object``."""
    return _parse_tagged_json(payload, "map<string, string>")


def get_single_object(parsed: Column) -> Column:
    """Return the tokens of a parsed payload, or null if it was not exactly one JSON object."""
    return when(get(parsed, 1)["end"].isNotNull(), get(parsed, 0))


def _parse_tagged_json(payload: Column, object_schema: str) -> Column:
    # Spark stops after the first JSON value. To detect trailing content, append a sentinel that must
    # parse as the second element. Payloads cannot forge it because its key has no colon prefix.
    tagged = when(
        payload.rlike(_NESTED_VALUE_PATTERN), _flatten_json(payload)
    ).otherwise(_tag_scalars(payload))
    with_sentinel = concat(lit("["), tagged, lit(',{"end":""}]'))
    return from_json(with_sentinel, f"array<{object_schema}>", _STRICT_JSON_OPTIONS)


def _tag_scalars(text: Column) -> Column:
    return regexp_replace(text, _SCALAR_PATTERN, '"$2:$1"')


def _flatten_json(payload: Column) -> Column:
    """Tag top-level scalars and encode nested values as raw JSON strings; return null for invalid JSON."""
    transitions = {
        top + lexeme_type: pushed
        for top, rules in _GRAMMAR.items()
        for lexeme_type, pushed in rules.items()
    }
    transition_map = map_from_arrays(
        split(lit(" ".join(transitions)), " "),
        split(lit(" ".join(transitions.values())), " "),
    )

    def consume_lexeme(state: Column, lexeme: Column) -> Column:
        stack = state["stack"]
        boundaries = state["cuts"]
        position = state["at"]
        lexeme_type = when(lexeme.startswith('"'), "string").when(
            lit("[]{}:,").contains(lexeme), lexeme
        )
        pushed = try_element_at(
            transition_map, concat(left(stack, lit(1)), lexeme_type.otherwise("scalar"))
        )
        next_stack = when(lexeme < "!", stack).otherwise(
            concat(pushed, substr(stack, lit(2)))
        )
        opens_nested = (stack == "VO") & lexeme.isin("[", "{")
        closes_nested = (length(stack) == 2) & lexeme.isin("]", "}")
        boundaries = when(
            opens_nested | closes_nested,
            array_append(boundaries, position + closes_nested.cast("int")),
        ).otherwise(boundaries)
        return struct(
            next_stack.alias("stack"),
            boundaries.alias("cuts"),
            (position + 1).alias("at"),
        )

    def flatten_lexemes(lexemes: Column) -> Column:
        def join_segments(state: Column) -> Column:
            def encode_segment(start: Column, index: Column) -> Column:
                stop = coalesce(get(state["cuts"], index + 1), state["at"])
                raw_text = array_join(F.slice(lexemes, start, stop - start), "")
                quoted = btrim(to_json(array(raw_text)), lit("[]"))
                return when(index % 2 == 1, quoted).otherwise(_tag_scalars(raw_text))

            return when(
                state["stack"] == "",
                array_join(transform(state["cuts"], encode_segment), ""),
            )

        initial_state = struct(
            lit("V").alias("stack"), lit([1]).alias("cuts"), lit(1).alias("at")
        )
        return aggregate(lexemes, initial_state, consume_lexeme, join_segments)

    lexemes = when(
        is_full_match(payload, f"(?:{_LEXEME_PATTERN})*+"),
        regexp_extract_all(payload, lit(_LEXEME_PATTERN), 0),
    )
    return transform(array(lexemes), flatten_lexemes)[0]


def get_members(tokens: Column) -> Column:
    """Return the ``name`` and ``token`` of each field in source order, including duplicate keys."""
    return transform(
        map_entries(tokens),
        lambda entry: struct(
            token_text(entry.key).alias("name"), entry.value.alias("token")
        ),
    )


def token_type(token: Column) -> Column:
    """Return a token's JSON type. Unquoted NaN and infinities count as numbers."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(":"), "string")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.endswith(":"), "number")
        .otherwise("boolean")
    )


def token_text(token: Column) -> Column:
    """Return the content of a string token, or the original text of any other token."""
    return when(token.startswith(":"), substr(token, lit(2))).otherwise(
        rtrim(token, lit(":"))
    )


def token_number(token: Column, quoted_decimals: bool = False) -> Column:
    """Parse a JSON number or a quoted NaN or infinity as a double; by default, other tokens return null."""
    text = token_text(token)
    is_numeric = (token_type(token) == "number") | text.isin(*NON_FINITE)
    if quoted_decimals:
        is_numeric = is_numeric | is_full_match(text, DECIMAL_PATTERN)
    return when(is_numeric, text.try_cast("double"))


def serialize_tick(ts_text: Column, price: Column, volume: Column) -> Column:
    """Serialize a tick in the producer format: single-line UTF-8 JSON with exactly three fields."""
    tick = struct(
        ts_text.alias("timestamp"), price.alias("price"), volume.alias("volume")
    )
    return to_json(tick, {"ignoreNullFields": "false"}).cast("binary")
