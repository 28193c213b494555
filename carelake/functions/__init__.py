"""Column-level building blocks (dates, flags, rates, code checks)."""

from carelake.functions.columns import (
    NULL_TOKENS,
    SEX_CODES,
    age_in_years,
    completed_years,
    count_flags,
    count_when,
    decode_values,
    flag_overlap,
    flag_readmission,
    gap_days,
    indicator_flag,
    month_bucket,
    normalize_code,
    npi_is_valid,
    parse_packed_date,
    safe_rate,
    safe_ratio,
)
