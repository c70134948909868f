"""Whitespace trimming and field name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, column

# All Unicode whitespace characters; the highest code point is the ideographic space, U+3000.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    text = column(text)
    # Trimming a character set is slow, so skip it when both ends are visible ASCII characters.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def normalize_name(name: str) -> str:
    """Normalize a column name: ``" Deal Value "`` becomes ``deal_value``."""
    return name.strip().lower().replace(" ", "_")


def normalized_name(name: ColumnOrName) -> Column:
    """Apply the `normalize_name` rules to column values, such as JSON keys."""
    return F.replace(F.lower(strip(name)), F.lit(" "), F.lit("_"))
