"""Spreadsheet null tokens.

Spreadsheet readers treat a set of placeholder texts as missing values; the
exports use them freely in optional fields.  They are turned into real NULLs
before validation so that "N/A" never passes as a value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts read as missing (the default missing-value markers of common
# spreadsheet readers), matched exactly: case-sensitive and untrimmed.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_token_free(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """``col`` with every null token replaced by NULL; other text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def normalize_null_tokens(
    df: DataFrame, columns: Iterable[str], tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Replace null tokens by NULL in ``columns``; all other columns untouched."""
    tokens = list(tokens)
    return df.withColumns({c: null_token_free(c, tokens) for c in columns})
