"""Split individual CSV lines into fields.

`from_csv` tolerates unescaped quotes and pads short lines, which hides malformed lines that must
be quarantined, so quoting is validated with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
# Possessive quantifiers prevent backtracking, so matching time is linear in the line length.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
LINE_PATTERN = rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split `line` into an array of unquoted fields, or return null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(LINE_PATTERN), transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
