"""Expressions for splitting CSV lines into cells and parsing cells as strings or numbers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Latin-1 whitespace characters; Spark's built-in ``trim`` only removes U+0020.
WHITE_SPACE = " \t\n\v\f\r\x85\xa0"

# Stricter than Spark's cast, which also accepts "7d", "nan" and "inf".
NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Possessive quantifiers prevent very long free-text cells from overflowing the regex stack.
QUOTED_COMMA_PATTERN = r'(?:^|,)"(?:[^",]++|"")*+,'
CELL_PATTERN = r'((?:"(?:[^"]++|"")*+")?[^,]*+),'
_SKIPPED_CELL_PATTERN = r'(?:[^",][^,]*+,|,|"(?:(?:[^"]++|"")*+")?[^,]*+,)'


def split_cells(line: str, needed: str | None = None) -> Column:
    """Split a CSV line into an array of cells, preserving their quotes.

    If only the first ``needed`` cells are required, the rest of the line may be left unsplit. The
    slower per-cell regex is applied only to the few lines that contain a quoted comma.
    """
    split_limit = f"{needed} + 1" if needed else "-1"
    return F.expr(f"""
        CASE WHEN contains({line}, '"') AND {line} RLIKE r'{QUOTED_COMMA_PATTERN}'
             THEN regexp_extract_all({line} || ',', r'{CELL_PATTERN}', 1)
             ELSE split({line}, ',', {split_limit}) END""")


def replace_quoted_commas(line: str) -> Column:
    """Replace quoted commas with semicolons so that every remaining comma is a delimiter."""
    cells_sql = f"regexp_extract_all({line} || ',', r'{CELL_PATTERN}', 1)"
    return F.expr(f"""
        CASE WHEN contains({line}, '"') AND {line} RLIKE r'{QUOTED_COMMA_PATTERN}'
             THEN array_join(transform({cells_sql}, cell -> replace(cell, ',', ';')), ',')
             ELSE {line} END""")


def extract_cells(line: str, positions: Sequence[int]) -> Column:
    """Extract the cells at ascending 1-based positions in one pass, without copying the others.

    Quotes are preserved. Positions past the end of the line yield empty strings.
    """
    gaps = [position - previous - 1 for previous, position in pairwise([0, *positions])]
    pattern = "".join(
        f"{_SKIPPED_CELL_PATTERN}{{{gap}}}+{CELL_PATTERN}" for gap in gaps
    )
    replacement = "\n".join(f"${group}" for group in range(1, len(gaps) + 1))
    padded_line = F.concat(F.col(line), F.lit("," * positions[-1]))
    return F.split(
        F.regexp_replace(padded_line, rf"(?s)\A{pattern}.*", replacement), "\n"
    )


def unquote_sql(cell: str) -> str:
    """Return SQL that strips a cell's enclosing quotes and unescapes doubled quotes."""
    return f"""
        CASE WHEN startswith({cell}, '"')
             THEN replace(substring({cell}, 2, length({cell}) - 2), '""', '"')
             ELSE {cell} END"""


def trim_whitespace_sql(text: str) -> str:
    """Return SQL that trims whitespace, including tabs and non-breaking spaces."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def cell_text_sql(cell: str) -> str:
    """Return the SQL expression for ``cell_text``."""
    return trim_whitespace_sql(unquote_sql(cell))


def number_sql(text: str) -> str:
    """Return the SQL expression for ``number``."""
    return f"""
        CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' AND abs(double({text})) < double('Infinity')
             THEN double({text}) END"""


def trim_whitespace(text: str) -> Column:
    """Trim leading and trailing whitespace."""
    return F.expr(trim_whitespace_sql(text))


def is_blank(text: str) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return F.expr(f"trim(LEADING '{WHITE_SPACE}' FROM {text}) = ''")


def cell_text(cell: str) -> Column:
    """Unquote and trim a cell returned by ``split_cells``."""
    return F.expr(cell_text_sql(cell))


def cell_at(cells: str, position: str) -> Column:
    """Return the cell at a 1-based position, or null if out of bounds or either input is null."""
    return F.expr(f"get({cells}, {position} - 1)")


def number(text: str) -> Column:
    """Parse a trimmed string as a finite double, returning null for any other value."""
    return F.expr(number_sql(text))
