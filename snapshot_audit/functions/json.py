"""Strict JSON typing on Spark VARIANT values.

``from_json`` maps an absent key, an explicit ``null`` and a value of the wrong
type all to NULL, so records that break the expected shape would slip through
as NULL columns. Parsing into VARIANT keeps the three apart: ``variant_get``
is SQL NULL only for an absent key (or a parent that is not an object), an
explicit JSON null is a variant null, and ``schema_of_variant`` names the JSON
type of a scalar. Everything here is a built-in expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Key of the element that marks the end of a parsed text.
END_KEY = "\u241Eend"


def parse_object(text: Column, arrays: list[str], values: list[str]) -> Column:
    """Top-level keys of ``text`` when it is exactly one JSON object, else NULL.

    A struct with an array<variant> per key in ``arrays`` and a variant per key
    in ``values``; a key that is absent, null or no array gives NULL. Each array
    element is a VARIANT of its own, so VARIANT's size limit holds for a single
    element and not for the whole text. The text is parsed as the first of two
    array elements, and the second holds the text's own hash: a truncated text, or
    anything after the object, gives no such pair.
    """
    fields = [f"`{k}`: array<variant>" for k in arrays] + [f"`{k}`: variant" for k in values] + [f"`{END_KEY}`: bigint"]
    mark = F.xxhash64(text)
    pair = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{END_KEY}":'), mark.cast("string"), F.lit("}]")),
        f"array<struct<{', '.join(fields)}>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    # Filtering a one-element array names the parsed pair once, so that it is parsed once.
    return F.get(F.get(F.filter(F.array(pair), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))[END_KEY] == mark)), F.lit(0)), F.lit(0))


def vget(v: Column, path: str) -> Column:
    """Sub-value of ``v`` at a dotted key path, as VARIANT; NULL when absent."""
    return F.variant_get(v, json_path(path), "variant")


def vstr(v: Column, path: str, type_: str = "string") -> Column:
    """Value at ``path`` cast to a SQL type; NULL when absent, null or not castable."""
    return F.try_variant_get(v, json_path(path), type_)


def json_path(path: str) -> str:
    """Dotted key path to a variant path: ``a.b`` -> ``$['a']['b']``."""
    if path in ("", "$"):
        return "$"
    return "$" + "".join(f"['{part}']" for part in path.split("."))


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (cast to an empty struct works)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


# Leading word of schema_of_variant -> JSON type name. Anything else
# (DOUBLE, DECIMAL, FLOAT, DATE, ...) is a non-integer number.
_TYPE_OF_SCHEMA = {
    "ABSENT": "absent",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "TINYINT": "integer",
    "SMALLINT": "integer",
    "INT": "integer",
    "BIGINT": "integer",
}


def sql_map(d: dict) -> str:
    """SQL text of a literal map<string,string>."""
    return "map(" + ", ".join(f"'{k}', '{v}'" for k, v in d.items()) + ")"


def sql_path(path: str) -> str:
    """Dotted key path as a variant path literal: ``a.b`` -> ``'$.a.b'``."""
    return "'$'" if path in ("", "$") else f"'$.{path}'"


def get_sql(rec: str, path: str, type_: str = "variant") -> str:
    """SQL text: value at ``path`` of the variant column ``rec`` (NULL when absent)."""
    if type_ == "variant":
        return f"variant_get({rec}, {sql_path(path)}, 'variant')"
    return f"try_variant_get({rec}, {sql_path(path)}, '{type_}')"


def json_type_sql(v: str) -> str:
    """SQL text of the JSON type name of a variant expression: absent, null,
    object, array, string, integer, number or boolean. ``schema_of_variant``
    is evaluated once."""
    head = f"regexp_extract(coalesce(schema_of_variant({v}), 'ABSENT'), '^[A-Z]+', 0)"
    return f"coalesce(element_at({sql_map(_TYPE_OF_SCHEMA)}, {head}), 'number')"


def json_type(v: Column) -> Column:
    """JSON type name of a variant column (see ``json_type_sql``)."""
    head = F.regexp_extract(F.coalesce(F.schema_of_variant(v), F.lit("ABSENT")), r"^[A-Z]+", 0)
    lookup = F.create_map(*[F.lit(x) for kv in _TYPE_OF_SCHEMA.items() for x in kv])
    return F.coalesce(F.element_at(lookup, head), F.lit("number"))


@dataclass(frozen=True)
class FieldRule:
    """One key of a strict record check.

    ``allowed`` lists the JSON types the value may have. ``required`` means an
    absent key fails. ``only_if`` limits the rule to records where a condition
    holds: a function from the record column's name to SQL text.
    """

    path: str
    allowed: tuple[str, ...]
    required: bool = True
    only_if: object = None


@dataclass(frozen=True)
class RecordCheck:
    """Ordered rules; the first failing rule names the field and the reason."""

    rules: tuple[FieldRule, ...] = field(default_factory=tuple)

    def failure_sql(self, rec: str = "rec") -> str:
        """SQL text of struct<field string, reason string> of the first failing rule, or NULL.

        reason is ``missing`` for an absent key (which includes keys below a
        parent that is not an object) and ``type`` for a value of another
        JSON type. Each rule maps the JSON type of its value through a literal
        map to '' (passes), 'missing' or 'type', so every key is typed once
        and the expression stays linear in the number of rules.
        """
        items = []
        for rule in self.rules:
            outcome = {t: "" for t in rule.allowed}
            outcome["absent"] = "missing" if rule.required else ""
            reason = f"coalesce(element_at({sql_map(outcome)}, {json_type_sql(get_sql(rec, rule.path))}), 'type')"
            if rule.only_if is not None:
                reason = f"CASE WHEN {rule.only_if(rec)} THEN {reason} ELSE '' END"
            items.append(f"named_struct('field', '{rule.path}', 'reason', {reason})")
        return f"get(filter(array({', '.join(items)}), x -> x.reason <> ''), 0)"

    def failure(self, rec: str = "rec") -> Column:
        """The first failing rule as a column (one expression parsed by Spark)."""
        return F.expr(self.failure_sql(rec))
