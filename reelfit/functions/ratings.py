"""Column expressions for validating, dating and sampling ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_KEY_COLUMNS = ("user_id", "movie_id")
RATING_COLUMNS = (*RATING_KEY_COLUMNS, "rating", "ts")

MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0

_SECONDS_PER_DAY = 86_400
_START_OF_2100 = 4_102_444_800

# Thirteen hex digits are 52 bits, which a double can represent exactly.
_SAMPLE_KEY_HEX_DIGITS = 13


def is_valid_rating() -> Column:
    """Check that the rating is within the valid range. Null and NaN do not pass."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def invalid_rating_reason() -> Column:
    """Return the reason a rating is invalid, or null if it is valid."""
    return F.when(F.isnull("rating"), "no_rating").when(~is_valid_rating(), "off_scale")


def is_liked() -> Column:
    return F.col("rating") >= LIKE_THRESHOLD


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / _SECONDS_PER_DAY).cast("int"))


def rating_day() -> Column:
    """Return the rating's UTC date, or null if ``ts`` is null, non-positive or after 2099."""
    ts = F.col("ts")
    return F.when(ts.between(1, _START_OF_2100 - 1), utc_date(ts))


def rating_digest(seed: int) -> Column:
    """Return the MD5 of ``seed:user_id:movie_id:ts`` for deterministic pseudorandom ordering."""
    key_expr = "concat_ws(':', user_id, movie_id, coalesce(string(ts), ''))"
    return F.expr(f"md5(concat('{int(seed)}:', {key_expr}))")


def digest_below(digest: Column, fraction: float) -> Column:
    """Check whether a digest is in the lowest ``fraction`` of the hash space, to within 2**-32."""
    return digest < f"{int(fraction * 16**8):08x}" if fraction < 1 else F.lit(True)


def digest_to_sample_key(digest: Column) -> Column:
    """Map a digest's prefix to a number in [0, 1), preserving sort order."""
    return _hex_prefix_to_long(digest, _SAMPLE_KEY_HEX_DIGITS) / float(
        16**_SAMPLE_KEY_HEX_DIGITS
    )


def assign_fold(seed: int, n_folds: int) -> Column:
    """Assign a deterministic, zero-based fold index. Duplicate ratings get the same fold."""
    return (_hex_prefix_to_long(rating_digest(seed), 8) % n_folds).cast("int")


def _hex_prefix_to_long(digest: Column, n_digits: int) -> Column:
    return F.conv(F.substring(digest, 1, n_digits), 16, 10).cast("long")
