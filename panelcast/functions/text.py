"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Regex matching zero or more of the same characters.
PADDING = r"\p{IsWhite_Space}*+"


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier. Source headers can contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, escaping special characters."""
    return F.col(quoted(name))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_sector(sector: Column) -> Column:
    """Trim and lowercase a sector name, returning null if it is blank."""
    text = sector.cast("string")
    # Fast path: most sectors are unpadded ASCII, and checking for that is cheaper than trimming.
    is_trimmed_ascii = text.rlike(r"\A[!-~][ -~]*+(?<! )\z")
    # With a collation, lower uses Unicode case rules instead of the JVM locale's.
    normalized = F.collate(F.lower(F.collate(strip(text), "UNICODE")), "UTF8_BINARY")
    return F.when(is_trimmed_ascii, F.lower(text)).when(
        ~text.rlike(rf"\A{PADDING}\z"), normalized
    )
