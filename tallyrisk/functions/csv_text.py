"""Parse RFC 4180 CSV text stored in a column.

Spark's CSV reader applies one schema to all files and silently repairs malformed quoting. Landed
files each have their own header and need strict validation, so column expressions parse them.
Possessive quantifiers keep matching linear and avoid stack overflows on long files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CELL = r'(?:"[^"]*+")++'
_PLAIN_CELL = r'(?:[^",\r\n]++|\r(?!\n))*+'
_CELL = f"(?:{_QUOTED_CELL}|{_PLAIN_CELL})"
_VALID_CSV = rf"\A{_CELL}(?:(?:,|\r?\n){_CELL})*+\z"
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED_CELL}|\r(?!\n))++'
_CELL_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'
_BYTE_ORDER_MARK = "\ufeff"


def sanitize_csv(content: Column) -> Column:
    """Strip the byte-order mark. Return an empty string for null input or malformed quoting."""
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    text = F.when(has_bom, F.substr(content, F.lit(2))).otherwise(content)
    return F.when(text.rlike(_VALID_CSV), text).otherwise("")


def csv_header(text: Column) -> Column:
    """Return the column names from `sanitize_csv` output, or an empty array if it has no records."""
    header_record = F.regexp_substr(text, F.lit(_RECORD))
    return F.coalesce(F.transform(csv_cells(header_record), unquote), F.array())


def csv_records(text: Column) -> Column:
    """Split `sanitize_csv` output into records, including the header and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def csv_cells(record: Column) -> Column:
    """Split a record into cells and strip their enclosing quotes. Pass each cell to `unquote`."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL_CONTENT), 1)


def unquote(cell: Column) -> Column:
    """Unescape doubled quotes in a cell returned by `csv_cells`."""
    return F.replace(cell, F.lit('""'), F.lit('"'))
