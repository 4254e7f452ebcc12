"""String matching and replacement. Patterns are matched literally, and null input returns null."""

import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    collate,
    get,
    initcap,
    instr,
    length,
    lit,
    overlay,
    replace,
    sha2,
    struct,
    substring_index,
    to_json,
    try_element_at,
    when,
)

from cohortlab.functions.literals import typed_literal

TextPairs = Sequence[tuple[str, str]]


def _reduce_balanced(
    combine: Callable[[Column, Column], Column], conditions: list[Column]
) -> Column:
    """Reduce the conditions as a balanced tree, since a long chain overflows the stack in Spark's analyzer."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return combine(
        _reduce_balanced(combine, conditions[:middle]),
        _reduce_balanced(combine, conditions[middle:]),
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return _reduce_balanced(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return _reduce_balanced(operator.and_, list(conditions) or [lit(True)])


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    return any_of(text.startswith(prefix) for prefix in prefixes)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return any_of(text.contains(substring) for substring in substrings)


def title_case(text: Column | str) -> Column:
    """Capitalize at Unicode word boundaries; plain ``initcap`` only splits on spaces."""
    # Spark skips a word's leading underscore and capitalizes the next letter. Inserting a digit prevents this.
    underscore = lit("_")
    escaped_underscore = lit("_0")
    title_cased = initcap(
        collate(replace(text, underscore, escaped_underscore), "UNICODE")
    )
    return replace(collate(title_cased, "UTF8_BINARY"), escaped_underscore, underscore)


def truncate_at_markers(text: Column, markers: Iterable[str]) -> Column:
    """Truncate the text before the first occurrence of each marker in order, without trimming whitespace."""
    for marker in filter(None, markers):
        text = substring_index(text, marker, 1)
    return text


def _numbered(pairs: TextPairs) -> Column:
    entries = [
        {"number": number, "old": old, "new": new}
        for number, (old, new) in enumerate(pairs, 1)
    ]
    return typed_literal(
        entries, "array<struct<number: int, old: string, new: string>>"
    )


def literal_pattern(text: str) -> str:
    """Escape the text so that it matches literally in a regular expression."""
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text)


def apply_tracked_edits(text: Column, edits: TextPairs) -> Column:
    """Apply the ``(old, new)`` edits sequentially, each replacing only the first occurrence.

    Returns ``struct<text, applied>``, where ``applied`` lists the 1-based indexes of the edits that changed the text.
    """

    def apply_edit(acc: Column, edit: Column) -> Column:
        current = acc["text"]
        old = edit["old"]
        new = edit["new"]
        position = instr(current, old)
        updated = struct(
            overlay(current, new, position, length(old)).alias("text"),
            array_append(acc["applied"], edit["number"]).alias("applied"),
        )
        return when((position > 0) & ~old.isin("", new), updated).otherwise(acc)

    initial = struct(
        text.alias("text"), typed_literal([], "array<int>").alias("applied")
    )
    # Most values match none of the edits, so a single regex check lets them skip the aggregate.
    has_match = text.rlike("|".join(literal_pattern(old) for old, _ in edits))
    return when(has_match, aggregate(_numbered(edits), initial, apply_edit)).otherwise(
        initial
    )


def replace_first(text: Column, edits: TextPairs) -> Column:
    """Apply the edits in order, each replacing only the first occurrence, and return the resulting text."""
    return apply_tracked_edits(text, edits)["text"]


def remove_first(text: Column, substrings: Iterable[str]) -> Column:
    """Remove the first occurrence of each substring, in order."""
    return replace_first(text, [(substring, "") for substring in substrings])


def recode(text: Column, aliases: TextPairs) -> Column:
    """Map an exact match to its first listed alias, without chaining. Other values pass through unchanged."""
    alias_map = typed_literal(dict(reversed(aliases)), "map<string, string>")
    return coalesce(try_element_at(alias_map, text), text)


def keyword_label(text: Column, keywords: TextPairs) -> Column:
    """Return the label of the first listed keyword found in the text, or null if none matches."""
    return get(
        F.filter(_numbered(keywords), lambda keyword: text.contains(keyword["old"])), 0
    )["new"]


def stable_id(*columns: str) -> Column:
    """Return a deterministic 128-bit hash of the given columns that distinguishes nulls from strings."""
    return F.substring(sha2(to_json(struct(*columns)), 256), 1, 32)
