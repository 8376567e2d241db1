"""SQL expressions for parsing the CSV dialect used by extracts and place lists.

Spark's CSV reader matches columns across files by position, silently pads or truncates rows, and
validates per row rather than per file. Station files have schema drift and must be accepted or rejected
as a whole, so they are parsed with these expressions instead. Multiline values are not supported.
"""

from collections.abc import Sequence

from frostline.functions import literal

# Strings treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'\G((?:[^,"]++|"[^"]*+")*+),'
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d(:\d\d)?)?\z"
_NUMBER_PATTERN = r"\A[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?+\z"


def split_nonblank_lines(text: str) -> str:
    """Split ``text`` into lines, dropping a leading byte-order mark and any empty or space-only lines."""
    without_bom = rf"if(startswith({text}, '\uFEFF'), substring({text}, 2), {text})"
    return rf"filter(split(replace({without_bom}, '\r\n', '\n'), '\n'), line -> trim(line) != '')"


def is_malformed(lines: str, header: str) -> str:
    """Check whether any of ``lines`` has an unclosed quote or more fields than ``header``."""
    outside_quotes = (
        """if(contains(line, '"'), regexp_replace(line, '"[^"]*+"', ''), line)"""
    )
    return f"""
        exists(transform({lines}, line -> {outside_quotes}),
               line -> contains(line, '"') OR substring_index(line, ',', size({header})) != line)"""


def split_fields(line: str) -> str:
    """Split a line on commas outside quotes."""
    quote_aware_split = (
        f"regexp_extract_all(concat({line}, ','), r'{_FIELD_PATTERN}', 1)"
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def unquote(field: str) -> str:
    """Strip enclosing quotes and surrounding spaces from a raw field."""
    trimmed = f"trim({field})"
    unquoted = (
        f"""trim(replace(substring({trimmed}, 2, length({trimmed}) - 2), '""', '"'))"""
    )
    return f"""if(startswith({trimmed}, '"') AND endswith({trimmed}, '"'), {unquoted}, {trimmed})"""


def parse_header(line: str) -> str:
    """Parse a header line into an array of column names."""
    return f"transform({split_fields(line)}, name -> {unquote('name')})"


def resolve_alias(header: str, aliases: Sequence[str]) -> str:
    """Return the first of ``aliases`` present in ``header``, or null if there is none."""
    cases = " ".join(
        f"WHEN array_contains({header}, {name}) THEN {name}"
        for name in map(literal, aliases)
    )
    return f"CASE {cases} END"


def column_index(header: str, aliases: Sequence[str]) -> str:
    """Return the zero-based index of the column selected by :func:`resolve_alias`."""
    return f"int(array_position({header}, {resolve_alias(header, aliases)}) - 1)"


def is_missing(value: str) -> str:
    """Check whether an unquoted value is in ``MISSING_TOKENS`` or is null because its line has too few fields."""
    return f"(coalesce({value}, '') IN ({', '.join(map(literal, MISSING_TOKENS))}))"


def as_text(value: str) -> str:
    """Return an unquoted value as is, or null if it is missing."""
    return f"if({is_missing(value)}, NULL, {value})"


def as_time(value: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date with optional ``HH:mm`` or ``HH:mm:ss``; return null otherwise."""
    return f"if({value} RLIKE r'{_TIME_PATTERN}', try_cast({value} AS timestamp_ntz), NULL)"


def as_number(value: str) -> str:
    """Parse a finite decimal number; return null otherwise."""
    number = f"try_cast({value} AS double)"
    return f"if({value} RLIKE r'{_NUMBER_PATTERN}' AND abs({number}) < double('inf'), {number}, NULL)"
