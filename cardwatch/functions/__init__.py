"""Column expressions used by the conformers and rules (all JVM-side)."""

from cardwatch.functions.parsing import (
    amount_is_number,
    clean_id,
    normalize_result,
    parse_amount,
    parse_timestamp,
    strip_space,
)
from cardwatch.functions.timing import MICROS_PER_HOUR, day_start, epoch_micros, hour_bucket, ntz_literal
from cardwatch.functions.naming import city_key, feed_of, file_date, full_name

__all__ = [
    "amount_is_number", "clean_id", "normalize_result", "parse_amount", "parse_timestamp",
    "strip_space", "day_start", "epoch_micros", "hour_bucket", "MICROS_PER_HOUR", "ntz_literal",
    "city_key", "feed_of", "file_date", "full_name",
]
