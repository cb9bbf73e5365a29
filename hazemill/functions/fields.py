"""CSV line splitting and field parsing. Arguments are column names or SQL expressions."""

from collections.abc import Mapping

# Tokens that represent a missing value in an extract.
MISSING_TOKENS = ("", "NA", "NaN")

# Matches a field and its leading comma. An unclosed quote extends to the end of the line.
_FIELD_PATTERN = r'\G,((?:"[^"]*+(?:""[^"]*+)*+"?)?[^,]*+)'
# Matches a segment of a quoted field, from the opening quote or previous segment to a closing or
# escaped (doubled) quote. The groups capture the text to keep.
_QUOTED_SEGMENT_PATTERN = r'(?:(\n)"|\G(?!\A))([^"\n]*+)"("?)'
# Spark's cast also accepts Infinity, nan, 1f and hexadecimal, so validate numbers by regex first.
_NUMBER_PATTERN = r"[ \t]*+[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+[ \t]*+"


def split_fields_sql(line: str) -> str:
    """Build SQL that splits a CSV line into unquoted fields.

    Lines without quotes use a plain split. Otherwise, delimiter commas are first replaced with
    newlines, which cannot appear in a field.
    """
    delimited = rf"regexp_replace(concat(',', {line}), r'{_FIELD_PATTERN}', '\n$1')"
    unquoted = f"regexp_replace({delimited}, r'{_QUOTED_SEGMENT_PATTERN}', '$1$2$3')"
    return rf"""if(contains({line}, '"'), split(substr({unquoted}, 2), '\n'), split({line}, ','))"""


def null_if_missing_sql(text: str) -> str:
    """Build SQL that replaces missing-value tokens with null."""
    return f"if({text} in {MISSING_TOKENS!r}, null, {text})"


def parse_number_sql(text: str) -> str:
    """Build SQL that parses a field as a double, or null if it is missing or non-numeric."""
    return f"nanvl(try_cast(nullif({text}, '') as double), null)"


def all_numeric_or_missing_sql(parsed_fields: Mapping[str, str]) -> str:
    """Build SQL that checks whether every given field is missing or a finite decimal number.

    ``parsed_fields`` maps each field to its :func:`parse_number_sql` expression, or to a column
    that already holds the parsed value.
    """
    field_pattern = f"(?:{'|'.join((_NUMBER_PATTERN, *MISSING_TOKENS))})"
    joined = f"concat_ws(',', {', '.join(parsed_fields)})"
    max_abs = f"greatest(0D, {', '.join(f'abs({number})' for number in parsed_fields.values())})"
    pattern = ",".join([field_pattern] * len(parsed_fields))
    return rf"({joined} rlike r'^{pattern}\z' and {max_abs} < double('inf'))"


def quoted_name(name: str) -> str:
    """Backtick-quote and escape a column name for use in ``col`` and SQL."""
    return "`" + name.replace("`", "``") + "`"
