"""Strict JSON parsing and null-preserving JSON serialization.

Spark's parser ignores trailing content after the first value, and converts numbers through a double even when reading
them as strings. Both problems are avoided by inserting a *sentinel* into the text before parsing. The sentinel is a
hash of the text itself, so in practice it cannot occur in the input.
"""

from collections.abc import Iterable

from cohorta.functions import sql

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'malformed')"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# Common number formats that round-trip through the parser unchanged.
_SHORT_NUMBER_PATTERN = r"(?:-?+[1-9][0-9]{0,17}+|0(?:\.0)?+|-?+[1-9][0-9]{0,6}+\.(?:[0-9]{0,7}[1-9]|0))(?![0-9.eE])"


def sentinel_for(text: str) -> str:
    """Derive the sentinel from a hash of ``text``."""
    return f"concat('#', hex(xxhash64({text})))"


def fields(names: Iterable[str], data_type: str) -> str:
    """Build a DDL field list in which every field has ``data_type``. Any JSON value can be read as a ``STRING``."""
    return ", ".join(f"{sql.column(name)} {data_type}" for name in names)


def parse(text: str, fields_ddl: str, sentinel: str) -> str:
    """Parse a JSON document. Use ``valid_object`` to validate and extract the result.

    The text is wrapped in an array between two sentinel elements. If it is not exactly one value, or closes the array
    itself, the parsed sentinels won't enclose exactly one element.
    """
    wrapped = f"""concat('{{"documents":[{{"_seal":"', {sentinel}, '"}},', {text}, ',{{"_seal":"', {sentinel}, '"}}]}}')"""
    wrapper_schema = (
        f"documents ARRAY<STRUCT<{fields_ddl}, _seal STRING>>, malformed STRING"
    )
    return f"from_json({wrapped}, {sql.string(wrapper_schema)}, {_STRICT_JSON_OPTIONS})"


def valid_object(parsed: str, sentinel: str) -> str:
    """Extract the struct from a ``parse`` result, or return null unless the text was exactly one valid JSON object."""
    sentinels_match = " AND ".join(
        f"get({parsed}.documents, {index})._seal = {sentinel}" for index in (0, 2)
    )
    is_valid = f"{parsed}.malformed IS NULL AND size({parsed}.documents) = 3 AND {sentinels_match}"
    return f"CASE WHEN {is_valid} THEN get({parsed}.documents, 1) END"


def escape_values(text: str, sentinel: str) -> str:
    """Escape JSON values so they can be read losslessly as ``STRING`` and recovered with ``unescape_value``.

    Numbers that a conversion to double would alter become strings tagged with the sentinel. Strings that start like an
    array or an object are prefixed with the sentinel so they aren't mistaken for one. Invalid JSON stays invalid.
    """
    next_number_pattern = rf"""r'\G((?:[^"0-9-]++|{_STRING_PATTERN}|{_SHORT_NUMBER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'"""
    quoted = f"""regexp_replace({text}, {next_number_pattern}, concat('$1"', {sentinel}, '($2)"'))"""
    return rf"""regexp_replace({quoted}, r'"(?=[{{\[]|\\u00[57][bB])', concat('"', {sentinel}))"""


def unescape_value(value: str, sentinel: str) -> str:
    """Recover the original text of a value escaped by ``escape_values``."""
    escape_pattern = rf"""concat('"?', {sentinel}, r'\(([^)]*+)\)"?|', {sentinel})"""
    return f"IF(contains({value}, {sentinel}), regexp_replace({value}, {escape_pattern}, '$1'), {value})"


def to_json_object(names: Iterable[str]) -> str:
    """Serialize the named columns as a JSON object, including null fields."""
    return f"to_json(struct({', '.join(map(sql.column, names))}), map('ignoreNullFields', 'false'))"
