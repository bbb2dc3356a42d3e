"""Shorten valid JSON lines that exceed the nesting or length limits of Spark's parser."""

import json
import re
from collections.abc import Collection

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<scalar>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)
      | (?P<mark>.|\Z)
    )""",
    re.VERBOSE | re.DOTALL,
)
# Grammar for objects and arrays, where "s" is a string and "v" is any other value.
_CONTAINER_PATTERNS = {
    "}": re.compile(r"\{(s:[sv](,s:[sv])*+)?"),
    "]": re.compile(r"\[([sv](,[sv])*+)?"),
}
# Maximum number of characters in a 64-bit integer literal.
_MAX_INTEGER_LENGTH = 20


def project_json_fields(line: str, fields: Collection[str]) -> str | None:
    """Project a line onto its top-level ``fields``, or return None if it is not one JSON object.

    Nested values and overlong numbers are replaced with ``[]``. The parser is iterative and never
    converts numbers, so it has no depth or size limit.
    """
    stack: list[list[str]] = [[]]
    top_level_tokens: list[str] = []
    for token in _TOKEN_PATTERN.finditer(line):
        text = token[token.lastgroup]
        symbol = "s" if token["string"] else "v"
        if text in _CONTAINER_PATTERNS:
            if not _CONTAINER_PATTERNS[text].fullmatch("".join(stack.pop())):
                return None
            text = "[]"
        elif text in ("{", "["):
            stack.append([text])
            continue
        elif token.lastgroup == "mark":
            stack[-1].append(text if text in (":", ",", "") else "?")
            continue
        stack[-1].append(symbol)
        if len(stack) == 2:
            top_level_tokens.append(
                text if token["string"] or len(text) <= _MAX_INTEGER_LENGTH else "[]"
            )
    if ["".join(symbols) for symbols in stack] != ["v"] or not line.lstrip().startswith(
        "{"
    ):
        return None
    members = zip(top_level_tokens[::2], top_level_tokens[1::2], strict=True)
    selected_members = (
        f"{key}:{value}" for key, value in members if json.loads(key) in fields
    )
    return f"{{{','.join(selected_members)}}}"
