"""SQL expressions for building and parsing extract keys and file names: ``station_<id>_<year>.csv``."""

EXTRACT_KEY = "concat_ws('_', 'station', string(station_id), string(data_year))"
EXTRACT_FILE_NAME = f"concat({EXTRACT_KEY}, '.csv')"

# Characters not allowed in a stored file name are base64-encoded and wrapped in this delimiter.
ESCAPE_MARK = "~%~"


def unescape_file_name(stored_name: str) -> str:
    """Decode a file name escaped by :func:`frostline.sinks.files.write_files`. Other names are returned unchanged."""
    decoded = "string(try_to_binary(translate(part, '-_', '+/'), 'base64'))"
    parts = f"transform(split({stored_name}, '{ESCAPE_MARK}'), (part, i) -> if(i % 2 = 0, part, {decoded}))"
    is_balanced = f"regexp_count({stored_name}, '{ESCAPE_MARK}') % 2 = 0"
    unescaped = f"aggregate({parts}, '', (name, part) -> concat(name, part))"
    return f"coalesce(if(contains({stored_name}, '{ESCAPE_MARK}') AND {is_balanced}, {unescaped}, NULL), {stored_name})"


def has_extract_affixes(file_name: str) -> str:
    """Check whether a file name has the extract prefix and suffix."""
    return f"(startswith({file_name}, 'station_') AND endswith({file_name}, '.csv'))"


def is_extract_name(file_name: str) -> str:
    """Check whether a file name has the extract prefix and suffix, plus station and year tokens."""
    return f"({has_extract_affixes(file_name)} AND {_file_name_token(file_name, 2)} IS NOT NULL)"


def parse_station_token(file_name: str) -> str:
    """Return the station token verbatim, so ``007`` and ``7`` remain distinct."""
    return _file_name_token(file_name, 1)


def parse_year(file_name: str) -> str:
    """Parse the year token as an integer, or return null if it is not four digits."""
    token = _file_name_token(file_name, 2)
    return rf"if({token} RLIKE r'\A[0-9]{{4}}\z', try_cast({token} AS int), NULL)"


def _file_name_token(file_name: str, index: int) -> str:
    return f"get(split(replace({file_name}, '.csv', ''), '_'), {index})"
