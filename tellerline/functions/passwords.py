"""Password hashing.

Uses unsalted SHA-256 to match the stored digests. This is not secure password storage:
protect any directory containing digests as if it contained plaintext passwords.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.functions.text import empty_as_null


def digest(password: Column | str) -> Column:
    """Return the SHA-256 digest of the UTF-8 password, or null if it is null or empty."""
    return F.unhex(F.sha2(empty_as_null(password), 256))


def as_hex(column: str) -> Column:
    """Format a digest as lowercase hexadecimal."""
    return F.lower(F.hex(column))


def hash_secrets(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each plaintext column ``x`` with ``x_digest`` before a shuffle can spill it."""
    return df.withColumns({f"{name}_digest": digest(name) for name in columns}).drop(
        *columns
    )
