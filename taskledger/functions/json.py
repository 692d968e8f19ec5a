"""Case-blind access to the properties of JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: double quotes only, and no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(c) -> Column:
    """True when the whole text is one JSON object, with nothing before or after it but white space.

    The parser stops at the end of the first value.  Wrapped in an array and in
    an object, text that goes on after its value no longer parses as one value.
    """
    text = _col(c)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    member = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), "d map<string,string>", STRICT_JSON)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & member["d"].isNotNull(), F.lit(False))


def is_json(c) -> Column:
    """True when the whole text is one JSON value of any kind."""
    text = _col(c)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    member = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), "d string", STRICT_JSON)
    is_null = F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", "") == "null"
    return F.coalesce(is_null | ((F.size(listed) == 1) & member["d"].isNotNull()), F.lit(False))


def json_map(c) -> Column:
    """Parse a JSON object into ``map<string,string>`` preserving key order and repeats.

    Non-objects (arrays, scalars, JSON null) and invalid text give null.  Scalar
    values keep their JSON text (``true``, ``15``); nested values their JSON.
    """
    return F.when(is_json_object(c), F.from_json(_col(c), "map<string,string>", STRICT_JSON))


def json_objects(c) -> Column:
    """A list of the one JSON object, as ``json_map`` gives it, that is the whole text; null for any other text.

    Text that is a value both in an array and in an object is one value, as in ``is_json_object``.
    """
    text = _col(c)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    member = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), "d map<string,string>", STRICT_JSON)
    return F.when(member["d"].isNotNull(), listed)


def lower_keys(doc_map) -> Column:
    """The map's keys lower-cased, in text order: the index for case-blind lookups.

    Compute it once per document (one lambda pass) and look properties up
    with ``property_value`` and ``has_property``, which use only built-in
    array functions.
    """
    return F.transform(F.map_keys(_col(doc_map)), lambda k: F.lower(k))


def property_value(doc_map, keys, name: str) -> Column:
    """Value of property ``name`` matched ignoring case; the last matching key wins.

    ``keys`` is ``lower_keys(doc_map)``.  The last match is the first one in
    the reversed key list.
    """
    keys = _col(keys)
    from_end = F.array_position(F.reverse(keys), F.lit(name.lower()))
    index = (F.size(keys) - from_end + 1).cast("int")
    return F.when(from_end > 0, F.element_at(F.map_values(_col(doc_map)), index))


def has_property(keys, name: str) -> Column:
    """True when some key matches ``name`` ignoring case; ``keys`` is ``lower_keys(doc_map)``."""
    return F.array_contains(_col(keys), F.lit(name.lower()))
