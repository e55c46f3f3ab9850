"""Split CSV lines into cells and parse the cells into typed values.

Current exports use *standard* formats: signed integers, case-insensitive ``true``/``false``, ISO
dates (a trailing time is ignored) and plain decimals. Older exports use *legacy* formats: ``1`` and
``0`` for booleans, month-first dates and ``NULL`` for missing values. Unparseable cells are null.

The parsers take and return SQL strings because a feed has up to 48 columns, and a single
``selectExpr`` is much faster to build than the equivalent ``Column`` objects.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

LEGACY_NULL = "NULL"

# Matches a cell and its trailing comma. A cell is quoted only if the closing quote ends the cell.
_CELL_PATTERN = r'(?:"(?=[^"]*",))?((?<=")[^"]*|[^,]*)"?,'
_BOOLEAN_PATTERN = r"(?i)^(true|false)\z"
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
_ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d([ T]\d\d?:\d\d.*)?\z"
_MONTH_FIRST_DATE_PATTERN = r"^(\d\d?)/(\d\d?)/(\d{4})\z"

# Values known to be valid without a cast: numbers too short to overflow, dates valid in any year.
_FAST_PATH_PATTERNS = {
    "int": r"-?\d{1,9}+",
    "bigint": r"-?\d{1,18}+",
    "decimal(10,2)": r"-?\d{1,8}+(?:\.\d\d?)?",
    "boolean": r"false|true|[01]",
    "date": (
        r"(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8]|(?<!02-)(?:29|30))(?: 00:00:00)?"
        r"|(?!2/(?:29|30))(?:[1-9]|1[0-2])/(?:[1-9]|[12]\d|30)/(?:19|20)\d\d"
    ),
}


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_cells(line: Column) -> Column:
    """Split a line into cells. Double-quoted cells may contain commas and are unquoted."""
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_cells).otherwise(F.split(line, ","))


def parse_cell_sql(cell: str, dtype: DataType) -> str:
    """Return SQL that parses ``cell`` as ``dtype``, or yields null for a non-standard format."""
    if isinstance(dtype, StringType):
        return f"if({cell} = '', NULL, {cell})"
    if isinstance(dtype, BooleanType):
        boolean_sql = f"if({cell} RLIKE r'{_BOOLEAN_PATTERN}', boolean({cell}), NULL)"
        return f"if({cell} = 'false', false, {boolean_sql})"
    for base_type, pattern in (
        (IntegralType, _INTEGER_PATTERN),
        (DecimalType, _DECIMAL_PATTERN),
        (DateType, _ISO_DATE_PATTERN),
    ):
        if isinstance(dtype, base_type):
            return f"if({cell} RLIKE r'{pattern}', try_cast({cell} AS {dtype.simpleString()}), NULL)"
    raise TypeError(f"CSV cells cannot hold a {dtype.simpleString()}")


def normalize_legacy_sql(cell: str, dtype: DataType) -> str:
    """Return SQL that rewrites a legacy-format ``cell`` as standard-format text."""
    if isinstance(dtype, StringType):
        return f"if({cell} = '{LEGACY_NULL}', NULL, {cell})"
    if isinstance(dtype, BooleanType):
        return f"CASE {cell} WHEN '0' THEN 'false' WHEN '1' THEN 'true' ELSE {cell} END"
    if isinstance(dtype, DateType):
        year_first = (
            f"regexp_replace({cell}, r'{_MONTH_FIRST_DATE_PATTERN}', '$3-$1-$2')"
        )
        iso_date = f"string(try_cast({year_first} AS date))"
        return f"if({cell} RLIKE r'{_MONTH_FIRST_DATE_PATTERN}', {iso_date}, {cell})"
    return cell


def classify_cell_sql(cell: str, dtype: DataType) -> str:
    """Return SQL that classifies a non-empty cell as ``read`` (standard), ``legacy`` or ``junk``."""
    parses_as_legacy = (
        f"({parse_cell_sql(normalize_legacy_sql(cell, dtype), dtype)}) IS NOT NULL"
    )
    return (
        f"CASE WHEN ({parse_cell_sql(cell, dtype)}) IS NOT NULL THEN 'read' "
        f"WHEN {cell} = '{LEGACY_NULL}' OR {parses_as_legacy} THEN 'legacy' ELSE 'junk' END"
    )


def build_valid_line_pattern(schema: StructType) -> str:
    """Build a regex that matches typical valid lines for ``schema`` and never an invalid one."""
    cell_patterns = (
        (
            r'(?:"[^"]*+"|[^,"]*+)'
            if isinstance(field.dataType, StringType)
            else f"(?:{_FAST_PATH_PATTERNS[field.dataType.simpleString()]}|{LEGACY_NULL}|)"
        )
        for field in schema
    )
    return "^" + ",".join(cell_patterns) + r"(?:,|\r?\z)"
