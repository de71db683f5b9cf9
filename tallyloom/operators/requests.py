"""Validation and scoring of JSON prediction requests in batch or streaming DataFrames.

A request is ``{"user_id": ..., "model_params": {feature: value, ...}}``. Bodies of exactly that shape, with no
escapes or nested values, are matched by an anchored regex and parsed in the JVM. All others fall back to Python's
strict decoder, because Spark's JSON functions accept trailing text after the closing brace.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrow_udf,
    btrim,
    coalesce,
    col,
    forall,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyloom.functions.arrays import literal_array
from tallyloom.functions.numeric import is_finite
from tallyloom.operators.regression import Regressor
from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

FEATURE_ERROR_COLUMNS = ("missing_features", "extra_features")
_DECODED_TYPE = pa.struct(
    [
        ("user_id", pa.string()),
        ("missing_features", pa.list_(pa.string())),
        ("extra_features", pa.list_(pa.string())),
        ("_values", pa.list_(pa.float64())),
    ]
)

# The JSON grammar without escapes or nesting. Java recurses on each group repetition, so the member count is capped.
_WHITESPACE = r"[ \t\n\r]*+"
_PLAIN_TEXT = r'[^"\\\x00-\x1f]*+'
_SCALAR = rf'(?:"{_PLAIN_TEXT}"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null)'
_MEMBER = rf'{_WHITESPACE}"({_PLAIN_TEXT})"{_WHITESPACE}:{_WHITESPACE}({_SCALAR}){_WHITESPACE}'
_REQUEST_PREFIX = rf'\A{_WHITESPACE}\{{{_WHITESPACE}"user_id"{_WHITESPACE}:{_WHITESPACE}({_SCALAR}){_WHITESPACE},{_WHITESPACE}"model_params"{_WHITESPACE}:{_WHITESPACE}\{{'
_PLAIN_REQUEST = rf"{_REQUEST_PREFIX}({_MEMBER}(?:,{_MEMBER}){{0,63}}+)\}}{_WHITESPACE}\}}{_WHITESPACE}\z"
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


def validate_requests(
    requests: DataFrame, required: Sequence[str], body_column: str = "body"
) -> DataFrame:
    """Replace ``body_column`` with ``user_id``, ``is_valid`` and the sorted missing and extra feature names.

    A request is valid if its user ID is a string or an integer and it has exactly the ``required`` features,
    regardless of their values. A body that is not a strict JSON object is treated as an empty object.
    """
    return _decode_requests(requests, required, body_column).drop("_values")


def score_requests(
    requests: DataFrame,
    model: Regressor | None,
    required: Sequence[str] = (),
    body_column: str = "body",
) -> DataFrame:
    """Replace ``body_column`` with a ``status`` and either a ``prediction`` or an ``error`` with its details.

    The error is ``invalid_parameters`` for an invalid request, or ``request_failed`` if a value is not a number,
    boolean or null, or if there is no model. ``required`` is used only when there is no model; otherwise the
    model's inputs are the required features.
    """
    decoded = _decode_requests(
        requests, model.roles.inputs if model else required, body_column
    )
    passthrough_columns = [name for name in requests.columns if name != body_column]
    if model:
        inputs = {
            name: col("_values")[position]
            for position, name in enumerate(model.roles.inputs)
        }
        decoded = model.predict(decoded.withColumns(inputs))
    has_failed = col("_values").isNull() if model else lit(True)
    error = when(~col("is_valid"), "invalid_parameters").when(
        has_failed, "request_failed"
    )
    prediction = col("prediction") if model else lit(None).cast("double")
    return decoded.select(
        *passthrough_columns,
        "user_id",
        when(error.isNull(), "ok").otherwise("error").alias("status"),
        error.alias("error"),
        *FEATURE_ERROR_COLUMNS,
        when(error.isNull(), prediction).alias("prediction"),
    )


def _decode_requests(
    requests: DataFrame, required: Sequence[str], body_column: str
) -> DataFrame:
    names = dict.fromkeys(required)

    @arrow_udf(from_arrow_type(_DECODED_TYPE))
    def decode(bodies: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=_JsonInteger, parse_constant=_reject_json_constant
        )
        encoded = pc.dictionary_encode(bodies, null_encoding="encode")
        decoded = pa.array(
            [
                _decode_request(decoder, body, names)
                for body in encoded.dictionary.to_pylist()
            ],
            _DECODED_TYPE,
        )
        return decoded.take(encoded.indices)

    def extract_reversed(group: int) -> Column:
        return reverse(regexp_extract_all("_members", lit(_MEMBER), group))

    is_plain = coalesce(col("_members") != "", lit(False))
    extracted = requests.withColumn(
        "_members", regexp_extract(body_column, _PLAIN_REQUEST, 2)
    ).withColumns(
        {
            "_user": regexp_extract(body_column, _REQUEST_PREFIX, 1),
            "_keys": extract_reversed(1),
            "_texts": extract_reversed(2),
        }
    )
    with_fallback = extracted.withColumn(
        "_doubtful", decode(when(~is_plain, col(body_column)))
    )
    passthrough_columns = [name for name in requests.columns if name != body_column]
    fields = _extract_plain_fields(required).items()
    parsed = with_fallback.select(
        *passthrough_columns,
        *[
            when(is_plain, expr).otherwise(col("_doubtful")[name]).alias(name)
            for name, expr in fields
        ],
    )
    is_valid = col("user_id").isNotNull() & (
        size("missing_features") + size("extra_features") == 0
    )
    return parsed.select(
        *passthrough_columns,
        "user_id",
        is_valid.alias("is_valid"),
        *FEATURE_ERROR_COLUMNS,
        "_values",
    )


def _extract_plain_fields(required: Sequence[str]) -> dict[str, Column]:
    """Build the same fields as :func:`_decode_request` from the raw JSON in ``_user``, ``_keys`` and ``_texts``."""

    def parse_number(text: Column) -> Column:
        """Parse a JSON scalar as a double, or NaN for a string. Avoids failed casts, as each costs an exception."""
        special_cases = (
            when(text == "true", 1.0)
            .when(text == "false", 0.0)
            .when(text.startswith('"'), math.nan)
        )
        return special_cases.when(text != "null", text.cast("double"))

    raw_user_id = col("_user")
    names = literal_array(required, "string")
    raw_values = transform(
        names, lambda name: get("_texts", array_position("_keys", name).cast("int") - 1)
    )
    numbers = transform(raw_values, parse_number)
    return {
        "user_id": when(
            raw_user_id.rlike(r'\A(?:"|-?[0-9]+\z)'), btrim(raw_user_id, lit('"'))
        ),
        "missing_features": sort_array(array_except(names, "_keys")),
        "extra_features": sort_array(array_except("_keys", names)),
        "_values": when(
            forall(numbers, lambda number: number.isNull() | is_finite(number)), numbers
        ),
    }


class _JsonInteger(str):
    """A JSON integer stored as a string, since it may overflow numeric types."""


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _decode_request(
    decoder: json.JSONDecoder, body: str | None, required: dict[str, None]
) -> tuple:
    try:
        request = _as_object(_parse_json(decoder, body or ""))
    except ValueError:
        request = {}
    user_id = request.get("user_id")
    features = _as_object(request.get("model_params"))
    return (
        _replace_lone_surrogates(user_id) if isinstance(user_id, str) else None,
        sorted(required.keys() - features.keys()),
        sorted(
            {
                _replace_lone_surrogates(name)
                for name in features.keys() - required.keys()
            }
        ),
        _as_numbers([features.get(name) for name in required]),
    )


def _parse_json(decoder: json.JSONDecoder, body: str) -> object:
    try:
        return decoder.decode(body)
    except RecursionError:
        return decoder.decode(_collapse_nested_json(decoder, body))


def _collapse_nested_json(decoder: json.JSONDecoder, body: str) -> str:
    """Validate arrays and objects more than two levels deep, innermost first, and replace each with ``[]``."""
    stack, offset = [[]], 0
    for token in _STRING_OR_BRACKET.finditer(body):
        if token[0] in ("[", "{"):
            stack[-1].append(body[offset : token.start()])
            stack.append([])
            offset = token.start()
        elif token[0] in ("]", "}") and len(stack) > 1:
            fragment = "".join(stack.pop()) + body[offset : token.end()]
            offset = token.end()
            if len(stack) > 2:
                decoder.decode(fragment)
                fragment = "[]"
            stack[-1].append(fragment)
    if len(stack) > 1:
        raise ValueError("a list or object is not closed")
    return "".join(stack[0]) + body[offset:]


def _as_object(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def _as_numbers(values: list) -> list[float | None] | None:
    """Convert feature values to doubles, preserving nulls. Return None if any is infinite or of an unsupported type."""
    if not set(map(type, values)) <= {_JsonInteger, float, bool, type(None)}:
        return None
    numbers = [None if value is None else float(value) for value in values]
    return None if math.inf in numbers or -math.inf in numbers else numbers


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD, since JSON escapes allow them but UTF-8 cannot encode them."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
