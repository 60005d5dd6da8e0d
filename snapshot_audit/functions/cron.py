"""Quartz cron schedules as SQL expressions.

A schedule has the fields second, minute, hour, day of month, month, day of
week and an optional year. Exactly one of the two day fields is ``?``.

Days are matched by labels. ``date_labels`` names everything a date is: ``15``,
``L-2`` (two days before the month's last), ``15W`` (the working day nearest to
the 15th), ``w6`` (a Friday), ``w6L`` (the month's last one), ``w6#2`` (its
second). ``schedule_fields`` turns the day fields into the labels they ask for,
of which a date has one at most.
"""

from __future__ import annotations

MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")
WEEKDAYS = ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT")
_VALUE = "[0-9]{1,4}|[A-Z]{3}"
_ITEM = rf"^(?:(\*)|({_VALUE})(?:-({_VALUE}))?)?(?:/([0-9]{{1,4}}))?$"


def _number(text: str, low: int, high: int, names: tuple[str, ...]) -> str:
    """SQL text: number or name as an integer within the bounds, else NULL."""
    value = f"try_cast({text} AS INT)"
    if names:
        listed = ", ".join(f"'{name}'" for name in names)
        value = f"coalesce(nullif(array_position(array({listed}), {text}), 0), {value})"
    return f"get(filter(array({value}), v -> v BETWEEN {low} AND {high}), 0)"


def field_values_sql(field: str, low: int, high: int, names: tuple[str, ...] = ()) -> str:
    """SQL text: the values that a field of lists, ranges and steps allows, NULL if it is unreadable.

    Ranges such as 22-2 run past the end. A step of 0 is none.
    """
    part = lambda i: f"regexp_extract(item, r'{_ITEM}', {i})"
    step = f"coalesce(try_cast({part(4)} AS INT), 1)"
    first = f"if({part(2)} = '', {low}, {_number(part(2), low, high, names)})"
    last = (
        f"CASE WHEN {part(3)} <> '' THEN {_number(part(3), low, high, names)}"
        f" WHEN {part(2)} = '' OR ({part(4)} <> '' AND {step} > 0) THEN {high} ELSE {first} END"
    )
    readable = f"item <> '' AND item RLIKE r'{_ITEM}' AND {step} <= {high}"
    spans = f"transform(split({field}, ','), item -> if({readable}, named_struct('a', {first}, 'b', {last}, 'by', greatest({step}, 1)), NULL))"
    size = high - low + 1
    values = f"transform(sequence(s.a, if(s.b < s.a, s.b + {size}, s.b), s.by), v -> CAST({low} + (v - {low}) % {size} AS INT))"
    # A NULL among the arrays makes the flattened array NULL.
    return f"array_distinct(flatten(transform({spans}, s -> if(s.a IS NULL OR s.b IS NULL, NULL, {values}))))"


PARTS = ("seconds", "minutes", "hours", "days", "months", "years")


def schedule_fields_sql(schedule: str) -> str:
    """SQL text: array of one struct with the PARTS of a schedule: days are labels, all others integers.

    The array is empty if any part can't be read or there are not six or seven fields.
    """
    at = lambda i: f"get(field, {i})"
    day, weekday = at(3), at(5)
    number = _number(f"regexp_extract({weekday}, '^({_VALUE})', 1)", 1, 7, WEEKDAYS)
    days = f"""CASE
        WHEN ({day} = '?') = ({weekday} = '?') THEN NULL
        WHEN {weekday} = '?' AND {day} RLIKE '^L(-([0-9]|[12][0-9]|30))?W?$' THEN array(replace({day}, 'L-0', 'L'))
        WHEN {weekday} = '?' AND {day} RLIKE '^([1-9]|[12][0-9]|3[01])W$' THEN array({day})
        WHEN {weekday} = '?' THEN transform({field_values_sql(day, 1, 31)}, d -> CAST(d AS STRING))
        WHEN {weekday} = 'L' THEN array('w7')
        WHEN {weekday} RLIKE '^({_VALUE})(L|#[1-5])$' THEN if({number} IS NULL, NULL, array(concat('w', {number}, regexp_extract({weekday}, '(L|#[1-5])$', 1))))
        ELSE transform({field_values_sql(weekday, 1, 7, WEEKDAYS)}, d -> concat('w', d))
    END"""
    parts = (
        field_values_sql(at(0), 0, 59),
        field_values_sql(at(1), 0, 59),
        field_values_sql(at(2), 0, 23),
        days,
        field_values_sql(at(4), 1, 12, MONTHS),
        field_values_sql(f"coalesce({at(6)}, '*')", 1970, 2099),
    )
    named = ", ".join(f"'{name}', {sql}" for name, sql in zip(PARTS, parts, strict=True))
    split = rf"filter(array(split(trim(upper({schedule})), r'\s+')), field -> size(field) IN (6, 7))"
    readable = " AND ".join(f"parts.{name} IS NOT NULL" for name in PARTS)
    return f"filter(transform({split}, field -> named_struct({named})), parts -> {readable})"


def date_labels_sql(date: str) -> str:
    """SQL text: array of all labels of a date."""
    last, number = f"day(last_day({date}))", f"dayofweek({date})"
    first = f"trunc({date}, 'MM')"
    # The working day nearest to day n of the month, without leaving the month.
    near = f"""CASE dayofweek(date_add({first}, n - 1))
        WHEN 7 THEN if(n > 1, n - 1, n + 2) WHEN 1 THEN if(n < {last}, n + 1, n - 2) ELSE n END"""
    worked = f"filter(sequence(1, {last}), n -> day({date}) = {near})"
    before = lambda n: f"if({last} = {n}, 'L', concat('L-', {last} - {n}))"
    return f"""concat(
        array(CAST(day({date}) AS STRING), {before(f'day({date})')}, concat('w', {number}), concat('w', {number}, '#', ceil(day({date}) / 7))),
        if(day({date}) + 7 > {last}, array(concat('w', {number}, 'L')), array()),
        flatten(transform({worked}, n -> array(concat(n, 'W'), concat({before('n')}, 'W'))))
    )"""
