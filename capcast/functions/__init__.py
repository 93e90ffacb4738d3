"""Column expressions shared by the operators (all JVM-side built-ins)."""

from capcast.functions.columns import (
    canonical_text, nan_to_null, zero_if_missing, utc_date, utc_hour, utc_month,
    is_service, safe_ratio,
)
