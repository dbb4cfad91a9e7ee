"""Column functions: strict dates, null tokens, identifiers and name similarity."""

from sitewatch.functions.dates import parse_export_date
from sitewatch.functions.nulls import NULL_TOKENS, normalize_null_tokens, null_token_free

__all__ = ["NULL_TOKENS", "normalize_null_tokens", "null_token_free", "parse_export_date"]
