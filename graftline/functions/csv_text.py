"""Parse a column of CSV text into records and cells.

All loads share this grammar. Spark's CSV reader applies one header to a whole folder, cannot split files with multiline
cells, and treats an unclosed quote as one long cell.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# A quote opens a quoted section only at the start of a cell. Possessive quantifiers avoid stack overflow on long cells.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_CELL}(?:,{_CELL})*+"
_PLAIN_CELL = r'(?>"[^",]*+"|[^",]*+)'
_CLOSED_CELL = rf'(?>"{_QUOTED_CONTENT}"|(?!"))[^,\n]*+'
_WELL_FORMED_CELL = (
    rf'(?>"{_QUOTED_CONTENT}"(?=,|\z)|(?>"(?:[^"\n]++|"")*+"|(?!"))[^,\n]*+)'
)


def split_records(text: Column) -> Column:
    """Split a file into records on LF or CRLF, header first. Empty lines and a byte-order mark are dropped."""
    return regexp_extract_all(regexp_replace(text, r"\A\x{FEFF}", ""), lit(_RECORD), 0)


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    raw_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    # Fast path: if no cell contains a comma or quote, quotes only enclose cells and can all be removed at once.
    is_plain = ~record.contains('"') | record.rlike(
        rf"\A{_PLAIN_CELL}(?:,{_PLAIN_CELL})*+\z"
    )
    return when(is_plain, split(replace(record, lit('"')), ",")).otherwise(
        transform(raw_cells, _unquote)
    )


def ends_inside_quotes(record: Column) -> Column:
    """Check whether a record, or its first few lines, ends inside a quoted cell."""
    return record.contains('"') & ~record.rlike(
        rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z"
    )


def always_ends_outside_quotes(line: Column) -> Column:
    """Cheaply check whether a line's suffix guarantees that it ends outside quotes, whatever its starting state.

    A lone quote after a cell's text cannot open a quoted section, and trailing empty cells do not change the state.
    """
    return line.contains('"') & line.rlike(r'(?s)\A(?>.*[^",\r])"(?:,""|,)*+\r?\z')


def has_valid_multiline_cells(record: Column) -> Column:
    """Check that each multiline cell ends at its closing quote. If not, that quote was meant to open another cell."""
    return record.rlike(rf"\A{_WELL_FORMED_CELL}(?:,{_WELL_FORMED_CELL})*+\z")


def header_index(header: Column, column_name: str | Column) -> Column:
    """Return the zero-based index of a column name's first occurrence in the header, or null if it is absent."""
    return (nullif(array_position(header, column_name), lit(0)) - 1).cast("int")


def _unquote(cell: Column) -> Column:
    quoted, suffix = (
        regexp_extract(cell, rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        cell.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(cell)
