"""Title keys for comparing catalogue titles loosely."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space for folding: Unicode white space plus the ASCII separators
# U+001C..U+001F, the same set Python's str.split() breaks on.
WHITESPACE_RUN = r"[\p{IsWhite_Space}\x1c-\x1f]+"


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark SQL has no built-in for it)."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def title_key(title: Column) -> Column:
    """NFC, lower case, white-space runs collapsed to one space, ends trimmed.

    Null stays null; a title that is only white space becomes the empty string.
    """
    collapsed = F.regexp_replace(F.lower(nfc(title)), WHITESPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
