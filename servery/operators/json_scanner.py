"""Project JSON text to the required fields, in a form that Spark's parser accepts. Runs inside Spark tasks.

The scanner recurses only into the given shape. Everything else is validated and skipped iteratively, so
there is no limit on nesting depth or on the length of a field name, string or number.
"""

import json
import re
from collections.abc import Mapping
from decimal import Context, DecimalException, Inexact, InvalidOperation, Overflow
from hashlib import sha256

from servery.functions.json import ESCAPED_NAME_MARKER, WILDCARD
from servery.operators.replay_task import pickle_module_by_value

pickle_module_by_value(__name__)

# Spark parses a number without precision loss if it has at most this many digits and no exponent.
EXACT_DIGITS = 38

# Well within the limit of Spark's parser. Longer field names are escaped and stored in the value.
_PLAIN_NAME_LENGTH = 10_000

# RFC 8259 tokens. The empty token marks the end of input.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = re.compile(
    rf"[ \t\n\r]*+(?P<token>(?P<scalar>{_STRING}|{_NUMBER}|true|false|null)|[\[\]{{}}:,]|\Z)"
)
_CLOSERS = {"[": "]", "{": "}"}


def project_json(text: str, shape: Mapping) -> str | None:
    """Return the JSON projected to the fields in `shape`, or None if `text` is not exactly one JSON value.

    For duplicate field names, the last value is kept. An array or object found where a scalar is expected is emptied.
    A number that Spark would round becomes a string wrapped in an array, so it is not mistaken for a number or string.
    """
    try:
        scanner = _Scanner(text)
        projected = scanner.read(shape)
        scanner.expect("")
    except ValueError:
        return None
    return projected


class _Scanner:
    def __init__(self, text: str):
        self._text = text
        self._look_at(0)

    def read(self, shape: object) -> str:
        """Read and project the next value. Recursion is bounded by the depth of `shape`."""
        open_token = self._next["token"]
        if open_token not in _CLOSERS:
            scalar = self._take_scalar()
            return _normalize_number(scalar) if scalar[-1].isdigit() else scalar
        close_token, entries = _CLOSERS[open_token], {}
        if not isinstance(shape, Mapping):
            self._skip()
            return open_token + close_token

        has_entry = self._enter()
        while has_entry:
            name = json.loads(self._take_name()) if close_token == "}" else len(entries)
            if name in shape or WILDCARD in shape:
                entries[name] = self.read(shape.get(name, shape.get(WILDCARD)))
            else:
                self._skip()
            has_entry = self._go_on(close_token)
        serialized = (
            map(_encode_field, entries, entries.values())
            if close_token == "}"
            else entries.values()
        )
        return open_token + ",".join(serialized) + close_token

    def expect(self, token: str) -> None:
        if self._take() != token:
            raise ValueError(f"expected {token or 'the end'}")

    def _skip(self) -> None:
        bracket_stack = []
        while True:
            close_token = _CLOSERS.get(self._next["token"])
            if close_token and self._enter():
                bracket_stack.append(close_token)
            else:
                if not close_token:
                    self._take_scalar()
                while bracket_stack and not self._go_on(bracket_stack[-1]):
                    bracket_stack.pop()
            if not bracket_stack:
                return
            if bracket_stack[-1] == "}":
                self._take_name()

    def _enter(self) -> bool:
        """Consume an opening bracket. If the container is empty, also consume its closing bracket and return False."""
        is_empty = _CLOSERS[self._take()] == self._next["token"]
        if is_empty:
            self._take()
        return not is_empty

    def _go_on(self, close_token: str) -> bool:
        """Consume the comma or closing bracket after an entry and return whether another entry follows."""
        has_comma = self._next["token"] == ","
        self.expect("," if has_comma else close_token)
        return has_comma

    def _take_name(self) -> str:
        name = self._take()
        if not name.startswith('"'):
            raise ValueError("expected a name")
        self.expect(":")
        return name

    def _take_scalar(self) -> str:
        if self._next["scalar"] is None:
            raise ValueError("expected a value")
        return self._take()

    def _take(self) -> str:
        token = self._next["token"]
        self._look_at(self._next.end())
        return token

    def _look_at(self, position: int) -> None:
        self._next = _TOKEN.match(self._text, position)
        if self._next is None:
            raise ValueError("expected a token")


def _normalize_number(number: str) -> str:
    # These limits cap a decimal at `EXACT_DIGITS` digits, regardless of its scale.
    context = Context(
        EXACT_DIGITS,
        Emin=-1,
        Emax=EXACT_DIGITS - 1,
        traps=[Inexact, InvalidOperation, Overflow],
    )
    try:
        return f"{context.create_decimal(number).normalize(context):f}"
    except DecimalException:
        return f'["{number}"]'


def _encode_field(name: str, value: str) -> str:
    encoded_name = json.dumps(name)
    if len(name) <= _PLAIN_NAME_LENGTH and not name.startswith(ESCAPED_NAME_MARKER):
        return f"{encoded_name}:{value}"
    return f"{json.dumps(ESCAPED_NAME_MARKER + sha256(encoded_name.encode()).hexdigest())}:[{encoded_name},{value}]"
