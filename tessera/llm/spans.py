"""Regular-expression matches with their places, as SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

# A running fold copies the list it builds for each item, so lists are built for so many items at a time.
CHUNK = 256


def running(items: str, zero: str, step: Callable[[str, str], str], emit: Callable[[str, str], str], element: str) -> str:
    """SQL for what ``emit`` lists for each of the ``items``, with a state that ``step`` carries from item to item.

    ``items`` and ``zero`` are SQL expressions; ``step`` and ``emit`` get the names
    of the state before an item and of the item, and return the next state and an
    array of ``element``.  States are worked out per chunk first, so the time grows
    in proportion to long lists.
    """
    fold = f"aggregate(chunk, {{0}}, (state, x) -> {step('state', 'x')})"
    empty = f"cast(array() as array<{element}>)"
    return f"""flatten(transform(
        transform(array({items}), list -> transform(sequence(0, greatest(size(list) - 1, 0) div {CHUNK}),
                                                    i -> slice(list, i * {CHUNK} + 1, {CHUNK}))),
        chunks -> flatten(zip_with(chunks,
            aggregate(chunks, named_struct('now', {zero}, 'before', array({zero})),
                (states, chunk) -> named_struct('now', {fold.format('states.now')},
                                                'before', concat(states.before, array({fold.format('states.now')}))),
                states -> states.before),
            (chunk, first) -> aggregate(coalesce(chunk, slice(chunks[0], 1, 0)),
                named_struct('now', first, 'found', {empty}),
                (at, x) -> named_struct('now', {step('at.now', 'x')}, 'found', concat(at.found, {emit('at.now', 'x')})),
                at -> at.found)))))"""


SPAN = "start: int, end: int, value: string, before: string, first_space: int, last_space: int"


def matches(text: str, pattern: str, context: int = 32, spaces: bool = False) -> str:
    """SQL for all matches of ``pattern`` in ``text``, both given as SQL expressions.

    Each match is a struct of ``start``, ``end`` (code points, end exclusive),
    ``value`` and up to ``context`` characters before it; with ``spaces`` also the
    number of spaces before its start and before its end.  The text is cut at the
    matches, and the lengths of cuts and matches are added up.
    """

    def measured(name: str, part: str) -> str:
        blanks = f"char_length({part}) - char_length(replace({part}, ' ', ''))" if spaces else "0"
        # What follows the last match doesn't matter.
        return (f"'{name}', if(value is null, 0, char_length({part})), "
                f"'{name}_spaces', if(value is null, 0, {blanks})")

    cuts = f"""zip_with(split({text}, {pattern}), regexp_extract_all({text}, {pattern}, 0), (piece, value) -> named_struct(
        'value', value, 'before', if(value is null, '', right(piece, {context})),
        {measured('skipped', 'piece')}, {measured('long', 'value')}))"""
    return running(
        cuts, "named_struct('at', 0, 'spaces', 0)",
        lambda state, x: f"""named_struct('at', {state}.at + {x}.skipped + {x}.long,
            'spaces', {state}.spaces + {x}.skipped_spaces + {x}.long_spaces)""",
        lambda state, x: f"""if({x}.value is null, cast(array() as array<struct<{SPAN}>>), array(named_struct(
            'start', {state}.at + {x}.skipped, 'end', {state}.at + {x}.skipped + {x}.long, 'value', {x}.value, 'before', {x}.before,
            'first_space', {state}.spaces + {x}.skipped_spaces,
            'last_space', {state}.spaces + {x}.skipped_spaces + {x}.long_spaces)))""",
        f"struct<{SPAN}>")


def literal(text: str) -> str:
    """A raw SQL string literal; the text may not hold a single quote."""
    if "'" in text:
        raise ValueError("a single quote can't stand in a raw literal")
    return f"r'{text}'"
