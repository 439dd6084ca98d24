"""ASCII-only lowercasing as a column expression."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, translate, when


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII uses `lower`, which is several times faster than `translate`."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
