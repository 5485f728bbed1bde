"""Check JSON values against JSON Schemas.

All keywords that restrict a value are supported but ``unevaluatedProperties``,
``unevaluatedItems``, anchors, dynamic references and references to other documents.
A keyword that isn't supported is reported as a problem, so no value passes unchecked.
``format`` only describes a value, as the standard has it by default.

A value ``{"$result": ...}`` stands for one that isn't known yet, and fits anything.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from decimal import Decimal
from urllib.parse import unquote

Schema = dict | bool

TYPES: dict[str, Callable[[object], bool]] = {
    "object": lambda v: isinstance(v, dict),
    "array": lambda v: isinstance(v, list),
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "null": lambda v: v is None,
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool) or isinstance(v, float) and v.is_integer(),
}
#: Keywords that say nothing about whether a value is right, or only with another one.
SILENT = set(
    """$schema $id id $comment $defs definitions title description default examples example deprecated readOnly writeOnly
    format contentEncoding contentMediaType contentSchema then else minContains maxContains additionalItems""".split()
)
CHECKED = set(
    """$ref type enum const allOf anyOf oneOf not if minimum maximum exclusiveMinimum exclusiveMaximum multipleOf
    minLength maxLength pattern items prefixItems contains minItems maxItems uniqueItems properties patternProperties
    additionalProperties propertyNames required dependentRequired dependentSchemas dependencies minProperties
    maxProperties""".split()
)


def unknown(value: object) -> bool:
    return isinstance(value, dict) and set(value) == {"$result"}


def holds_unknown(value: object) -> bool:
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return unknown(value) or any(map(holds_unknown, inner))


def same(value: object, other: object) -> bool:
    """Equal as JSON: 1 is 1.0, but not true."""
    if unknown(value):
        return True
    if isinstance(value, dict) and isinstance(other, dict):
        return set(value) == set(other) and all(same(value[k], other[k]) for k in value)
    if isinstance(value, list) and isinstance(other, list):
        return len(value) == len(other) and all(map(same, value, other))
    return isinstance(value, bool) == isinstance(other, bool) and value == other


def matches(pattern: str, text: str) -> bool:
    """As in JavaScript, ``$`` is only the end, and digits and word letters are ASCII."""
    ends = re.sub(r"(\\.|\[(?:\\.|[^\]\\])*\])|\$", lambda m: m[1] or r"\Z", pattern, flags=re.DOTALL)
    return re.search(ends, text, re.ASCII) is not None


def problems(value: object, schema: Schema) -> list[str]:
    """What in ``value`` breaks ``schema``, and what in the schema can't be checked."""
    check = _Check(schema)
    try:
        found = list(check.of(value, schema, "$"))
    except (TypeError, ValueError, AttributeError, ArithmeticError, re.error, RecursionError) as error:
        found = [f"schema can't be used: {type(error).__name__}"]
    return found + [f"schema: {keyword} is not supported" for keyword in sorted(check.not_supported)]


class _Check:
    def __init__(self, root: Schema):
        self.root = root
        self.not_supported: set[str] = set()

    def fits(self, value: object, schema: Schema) -> bool:
        return next(self.of(value, schema, ""), None) is None

    def referred(self, reference: str) -> Schema:
        found = self.root
        try:
            if reference[:1] != "#" or reference[1:2] not in ("", "/"):
                raise KeyError(reference)
            for part in unquote(reference).split("/")[1:]:
                part = part.replace("~1", "/").replace("~0", "~")
                found = found[int(part)] if isinstance(found, list) else found[part]
        except (KeyError, IndexError):
            self.not_supported.add(f"$ref {reference}")
            return True
        return found

    def of(self, value: object, schema: Schema, path: str) -> Iterator[str]:
        if unknown(value) or schema is True:
            return
        if schema is False:
            yield f"{path}: not allowed"
            return
        self.not_supported |= set(schema) - CHECKED - SILENT
        kinds = schema.get("type", [])
        kinds = [kinds] if isinstance(kinds, str) else kinds
        self.not_supported |= {f"type {kind}" for kind in kinds if kind not in TYPES}
        if kinds and not any(TYPES[kind](value) for kind in kinds if kind in TYPES):
            yield f"{path}: not of type {' or '.join(kinds)}"
            return
        if "enum" in schema and not any(same(value, each) for each in schema["enum"]):
            yield f"{path}: not one of the allowed values"
        if "const" in schema and not same(value, schema["const"]):
            yield f"{path}: not the allowed value"
        yield from self.combined(value, schema, path)
        if TYPES["number"](value):
            yield from self.number(value, schema, path)
        elif isinstance(value, str):
            yield from self.size(len(value), schema, "Length", path)
            if "pattern" in schema and not matches(schema["pattern"], value):
                yield f"{path}: doesn't match {schema['pattern']}"
        elif isinstance(value, list):
            yield from self.array(value, schema, path)
        elif isinstance(value, dict):
            yield from self.object(value, schema, path)

    def size(self, size: int, schema: dict, of: str, path: str) -> Iterator[str]:
        if size < schema.get(f"min{of}", 0):
            yield f"{path}: under min{of} {schema[f'min{of}']}"
        if size > schema.get(f"max{of}", size):
            yield f"{path}: over max{of} {schema[f'max{of}']}"

    def combined(self, value: object, schema: dict, path: str) -> Iterator[str]:
        if "$ref" in schema:
            yield from self.of(value, self.referred(schema["$ref"]), path)
        for part in schema.get("allOf", []):
            yield from self.of(value, part, path)
        if "anyOf" in schema and not any([self.fits(value, part) for part in schema["anyOf"]]):
            yield f"{path}: fits none of anyOf"
        # What isn't known yet fits too much to tell that a value fits more than it may.
        known = not {"oneOf", "not", "if"} & set(schema) or not holds_unknown(value)
        if "oneOf" in schema:
            fitting = sum(self.fits(value, part) for part in schema["oneOf"])
            if not fitting or known and fitting > 1:
                yield f"{path}: fits {fitting} of oneOf"
        if "not" in schema and self.fits(value, schema["not"]) and known:
            yield f"{path}: fits what it must not"
        if "if" in schema:
            then, other = schema.get("then", True), schema.get("else", True)
            applies = self.fits(value, schema["if"])
            if known or not applies:
                yield from self.of(value, then if applies else other, path)
            elif not self.fits(value, then) and not self.fits(value, other):
                yield f"{path}: fits neither then nor else"

    def number(self, value: float, schema: dict, path: str) -> Iterator[str]:
        least, most = schema.get("exclusiveMinimum"), schema.get("exclusiveMaximum")
        # Older schemas have true here, for the limit beside it.
        least, most = (schema.get(k) if x is True else None if x is False else x for k, x in (("minimum", least), ("maximum", most)))
        if value < schema.get("minimum", value) or least is not None and value <= least:
            yield f"{path}: too small"
        if value > schema.get("maximum", value) or most is not None and value >= most:
            yield f"{path}: too large"
        if "multipleOf" in schema and Decimal(str(value)) % Decimal(str(schema["multipleOf"])):
            yield f"{path}: not a multiple of {schema['multipleOf']}"

    def array(self, value: list, schema: dict, path: str) -> Iterator[str]:
        yield from self.size(len(value), schema, "Items", path)
        first, rest = schema.get("prefixItems", []), schema.get("items", True)
        if isinstance(rest, list):  # older schemas
            first, rest = rest, schema.get("additionalItems", True)
        for i, item in enumerate(value):
            yield from self.of(item, first[i] if i < len(first) else rest, f"{path}[{i}]")
        if "contains" in schema:
            fitting = sum(self.fits(item, schema["contains"]) for item in value)
            sure = sum(self.fits(item, schema["contains"]) for item in value if not holds_unknown(item))
            if fitting < schema.get("minContains", 1) or sure > schema.get("maxContains", sure):
                yield f"{path}: contains {fitting} of the items asked for"
        if schema.get("uniqueItems"):
            known = [item for item in value if not holds_unknown(item)]
            if any(same(item, other) for i, item in enumerate(known) for other in known[:i]):
                yield f"{path}: has an item twice"

    def object(self, value: dict, schema: dict, path: str) -> Iterator[str]:
        yield from self.size(len(value), schema, "Properties", path)
        yield from (f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value)
        known, patterns = schema.get("properties", {}), schema.get("patternProperties", {})
        others = schema.get("additionalProperties", True)
        for name in sorted(value):
            parts = [known[name]] if name in known else []
            parts += [part for pattern, part in patterns.items() if matches(pattern, name)]
            if not parts and others is False:
                yield f"{path}.{name}: unknown"
            for part in parts or [others] * (others is not False):
                yield from self.of(value[name], part, f"{path}.{name}")
            if not self.fits(name, schema.get("propertyNames", True)):
                yield f"{path}.{name}: name not allowed"
        needs = [*schema.get("dependencies", {}).items(), *schema.get("dependentRequired", {}).items(), *schema.get("dependentSchemas", {}).items()]
        for name, needed in needs:
            if name in value:
                yield from self.of(value, {"required": needed} if isinstance(needed, list) else needed, path)
