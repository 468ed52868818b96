"""Extract numbers from strings that must contain exactly one strict JSON object.

`from_json` ignores trailing content after the first value, and cannot distinguish a missing member
from null or the number 1 from the string "1". None of this affects flat numeric objects, which make
up nearly all traffic. Other inputs take a slower path that handles these cases.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrisk.functions.cells import parse_number

_WHITESPACE = r"[ \t\r\n]*+"
_FINITE_NUMBER = (
    r"-?(?:0|[1-9][0-9]{0,99}+)(?:\.[0-9]{1,99}+)?+(?:[eE][+-]?[0-9]{1,2}+)?+"
)
_MEMBER = rf'{_WHITESPACE}"\w{{1,99}}+":{_WHITESPACE}{_FINITE_NUMBER}{_WHITESPACE}'
_FLAT_OBJECT = rf"\A\{{{_MEMBER}(?:,{_MEMBER})*+\}}{_WHITESPACE}\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_json_members(text: Column, names: Sequence[str]) -> Column:
    """Extract the named top-level members, or return null unless `text` is exactly one JSON object.

    The result has one field per name: null if the member is missing, otherwise a struct of
    `is_number` and the finite `value` parsed from a number, boolean or numeric string. For
    duplicate keys, the last occurrence is used.
    """
    return F.when(text.rlike(_FLAT_OBJECT), _parse_flat_object(text, names)).otherwise(
        _evaluate_once(
            _parse_entries(text), lambda entries: _members_from_entries(entries, names)
        )
    )


def _parse_flat_object(text: Column, names: Sequence[str]) -> Column:
    def to_member(number: Column) -> Column:
        return F.when(number.isNotNull(), _member_struct(F.lit(True), number))

    numbers = F.from_json(text, ", ".join(f"`{name}` double" for name in names))
    return _evaluate_once(
        numbers,
        lambda parsed: F.struct(*(to_member(parsed[n]).alias(n) for n in names)),
    )


def _parse_entries(text: Column) -> Column:
    """Parse a JSON object into ordered `key`/`value` string entries; return null for other input.

    A space is inserted after every quote, so only strings start with a space. The text is then
    wrapped in an array followed by a sentinel object, which only a complete parse reaches. The
    sentinel key has no leading space, so it cannot collide with a key from the input.
    """
    padded = F.replace(text, F.lit('"'), F.lit('" '))
    wrapped = F.concat(F.lit("["), padded, F.lit(',{"end":1}]'))

    def get_entries_if_complete(objects: Column) -> Column:
        return F.when(
            F.get(objects, 1)["end"].isNotNull(), F.map_entries(F.get(objects, 0))
        )

    return _evaluate_once(
        F.from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS),
        get_entries_if_complete,
    )


def _members_from_entries(entries: Column, names: Sequence[str]) -> Column:
    def to_member(entry: Column) -> Column:
        text = entry["value"]
        value = (
            F.when(text == "true", 1.0)
            .when(text == "false", 0.0)
            .otherwise(parse_number(text))
        )
        # A number that overflows a double is parsed as "Infinity", including the quotes.
        return _member_struct(text.isNotNull() & text.rlike('^[-0-9"]'), value)

    def get_last_member(key: Column) -> Column:
        matches = F.filter(entries, lambda entry: entry["key"] == key)
        return F.try_element_at(F.transform(matches, to_member), F.lit(-1))

    def to_named_struct(members: Column) -> Column:
        return F.struct(
            *(members[index].alias(name) for index, name in enumerate(names))
        )

    members = F.transform(F.lit([f" {name}" for name in names]), get_last_member)
    return F.when(entries.isNotNull(), _evaluate_once(members, to_named_struct))


def _member_struct(is_number: Column, value: Column) -> Column:
    return F.struct(is_number.alias("is_number"), value.alias("value"))


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once regardless of how often `func` references it."""
    return F.transform(F.array(expr), func)[0]
