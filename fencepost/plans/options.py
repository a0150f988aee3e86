"""Checking job options: input, destination, window size and method.

The checks, in order, and the reason reported for the first that fails:

* ``missing_input`` – no input path;
* ``missing_dbname`` – no destination (an empty name is present);
* ``bad_window`` – the window, when given, must be an optional sign and
  decimal digits only, with a value from 1 to 2147483647;
* ``bad_method`` – the method, when given, must be exactly ``default`` or
  ``tukey`` (case and blanks matter).

Absent window and method mean 100 and ``default``.  The same rules exist
as a Python check for one submission and as column expressions for a table
of submissions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_WINDOW = 100
DEFAULT_METHOD = "default"
MAX_WINDOW = 2147483647
_WINDOW_TEXT = r"[+-]?[0-9]+"


class OptionError(ValueError):
    """A job option was missing or malformed; ``reason`` names the check."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


@dataclass(frozen=True)
class RunOptions:
    source: object
    destination: str
    window: int = DEFAULT_WINDOW
    method: str = DEFAULT_METHOD


def check_options(source, destination, window=None, method=None) -> RunOptions:
    """Validate one submission's options; raise :class:`OptionError` on the first failure.

    ``source`` is the input, as a path or a frame of lines.
    """
    if source is None:
        raise OptionError("missing_input", "an input path is required")
    if destination is None:
        raise OptionError("missing_dbname", "a destination name is required")
    if window is None:
        w = DEFAULT_WINDOW
    elif isinstance(window, int) and not isinstance(window, bool):
        w = window
    elif isinstance(window, str) and re.fullmatch(_WINDOW_TEXT, window):
        w = int(window)
    else:
        raise OptionError("bad_window", f"window must be a whole number, got {window!r}")
    if not 1 <= w <= MAX_WINDOW:
        raise OptionError("bad_window", f"window must be between 1 and {MAX_WINDOW}, got {window!r}")
    m = DEFAULT_METHOD if method is None else method
    if m not in ("default", "tukey"):
        raise OptionError("bad_method", f"method must be 'default' or 'tukey', got {method!r}")
    return RunOptions(source, destination, w, m)


def _window_value(arg: Column) -> Column:
    digits = F.regexp_replace(arg, r"^[+-]?0*", "")
    # More digits after leading zeros are out of range anyway.
    mag = F.when(F.length(digits) <= 18, F.coalesce(digits.try_cast("bigint"), F.lit(0)))
    return F.when(arg.startswith("-"), -mag).otherwise(mag)


def validate_options(runs: DataFrame) -> DataFrame:
    """Check every submission of a runs table: ``accepted``, ``reason``, ``window``, ``method``."""
    w_arg, m_arg = F.col("window_arg"), F.col("method_arg")
    w_val = _window_value(w_arg)
    in_range = F.coalesce(w_val.between(1, MAX_WINDOW), F.lit(False))
    window_ok = w_arg.isNull() | (w_arg.rlike(rf"^{_WINDOW_TEXT}\z") & in_range)
    method_ok = m_arg.isNull() | m_arg.isin("default", "tukey")
    reason = (
        F.when(F.col("input_path").isNull(), F.lit("missing_input"))
        .when(F.col("dbname").isNull(), F.lit("missing_dbname"))
        .when(~window_ok, F.lit("bad_window"))
        .when(~method_ok, F.lit("bad_method"))
    )
    out = runs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    acc = F.col("accepted")
    return out.select(
        "run_id", "accepted", "reason",
        F.when(acc, F.coalesce(w_val, F.lit(DEFAULT_WINDOW))).cast("int").alias("window"),
        F.when(acc, F.coalesce(m_arg, F.lit(DEFAULT_METHOD))).alias("method"),
    )
