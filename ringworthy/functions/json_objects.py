"""Fallback parser for JSON that Spark rejects because of size, nesting depth or duplicate keys."""

from __future__ import annotations

import json
import re
from collections.abc import Collection

# Matches RFC 8259 tokens. Any other character becomes an invalid token that the parser rejects.
_TOKEN_PATTERN = re.compile(
    r"""(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")"""
    r"|(?P<scalar>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"
    r"|[^ \t\n\r]"
)
_VALUE_START_TOKENS = {"string", "scalar", "{", "["}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_MAX_INTEGER_LENGTH = len(str(-(2**63)))


def extract_scalar_fields(text: str, names: Collection[str]) -> str | None:
    """Return JSON with only the fields in ``names``, or None if ``text`` is not one valid object.

    Nested values and numbers too long for 64 bits become null. Parsing is iterative, so there is
    no limit on nesting depth.
    """
    fields, stack, expected, name = {}, [], {"{"}, None
    for match in _TOKEN_PATTERN.finditer(text):
        token = match[0]
        kind = match.lastgroup or match[0]
        if kind == "string" and "key" in expected:
            name, expected = json.loads(token), {":"}
            continue
        if kind not in expected:
            return None
        if kind in _VALUE_START_TOKENS and len(stack) == 1 and name in names:
            supported = (
                kind == "string"
                or kind == "scalar"
                and len(token) <= _MAX_INTEGER_LENGTH
            )
            fields[name] = token if supported else "null"
        if kind in _CLOSING_BRACKETS:
            stack.append(_CLOSING_BRACKETS[kind])
            expected = {"key", "}"} if kind == "{" else {*_VALUE_START_TOKENS, "]"}
        elif kind in (":", ","):
            expected = (
                {"key"} if (kind, stack[-1]) == (",", "}") else _VALUE_START_TOKENS
            )
        else:
            if kind == stack[-1]:
                stack.pop()
            expected = {",", stack[-1]} if stack else set()
    if expected:
        return None
    return (
        "{"
        + ",".join(f"{json.dumps(name)}:{value}" for name, value in fields.items())
        + "}"
    )
