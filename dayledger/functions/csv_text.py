"""Column expressions for parsing CSV text.

Spark's CSV reader maps columns by position across files and tolerates malformed quoting. Exports
need per-file headers and quote validation, so they are parsed with these expressions instead.
Records end in LF or CRLF. Double quotes must either enclose a whole cell or be escaped by doubling
inside a quoted cell. Backslashes are not escape characters.

All quantifiers are possessive, so matching takes linear time and constant stack space on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_WELL_QUOTED = rf'\A(?:[^"]++|(?<![^,\n]){_QUOTED_CELL}(?=,|\r?\n|\z))*+\z'
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_CELL_AND_COMMA = rf"({_QUOTED_CELL}|[^,]*+),"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark, if present."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def is_well_quoted(text: Column) -> Column:
    """Check that every double quote in the text follows the CSV quoting rules."""
    return ~text.contains('"') | text.rlike(_WELL_QUOTED)


def split_records(text: Column) -> Column:
    """Split validly quoted CSV into records, skipping empty lines and keeping quoted newlines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_cells(record: Column) -> Column:
    """Split a record into cells without unquoting them."""
    quoted = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_AND_COMMA), 1
    )
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ","))


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
