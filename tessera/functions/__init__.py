"""Column functions used by the jobs; all are built-in Spark expressions."""

from tessera.functions.numeric import (
    MONEY,
    age_label,
    band,
    format_fixed,
    money,
    money_sum,
    round_to,
    salary_band,
    tenths_c_to_f,
)
from tessera.functions.time import utc_date, utc_hour_start, utc_month_start_of_seconds
from tessera.functions.text import (
    ASCII_NON_WORD,
    HASHTAG,
    NON_ASCII,
    NON_WORD,
    SPACE,
    drop_empty,
    hashtag_count,
    hashtags,
    regex_match_count,
    regex_matches,
    strip_non_ascii,
    tokens_ascii,
    tokens_unicode,
    tokens_whitespace,
)

__all__ = [
    "MONEY", "age_label", "band", "format_fixed", "money", "money_sum", "round_to",
    "salary_band", "tenths_c_to_f",
    "ASCII_NON_WORD", "HASHTAG", "NON_ASCII", "NON_WORD", "SPACE", "drop_empty",
    "hashtag_count", "hashtags", "regex_match_count", "regex_matches",
    "strip_non_ascii", "tokens_ascii", "tokens_unicode", "tokens_whitespace",
    "utc_date", "utc_hour_start", "utc_month_start_of_seconds",
]
