"""Rule presets for the cleaning stages.

``AS_WRITTEN`` reproduces the batch job's rules exactly, defects included, so
reports match what the existing warehouse holds. ``CORRECTED`` fixes the rules
whose behaviour contradicts their intent (see the README). Both share one code
path; only these switches differ.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt


@dataclasses.dataclass(frozen=True)
class Rules:
    as_of: _dt.date = _dt.date(2019, 11, 1)
    # Money and amounts
    strip_thousands: bool = False       # '$45,000' parses to 45000
    keep_amount_sign: bool = False      # refunds stay negative
    # Users
    lenient_gender: bool = False        # trim, ignore case, M/F, 'Other'
    strict_credit_band: bool = False    # 740-800 Good, 801-850 Excellent, NULL outside 300-850
    inclusive_coordinates: bool = False  # keep +-90 latitude, check longitude +-180
    # Cards
    lenient_month_year: bool = False    # accept one-digit months such as '3/2022'
    # Transactions
    ignore_error_case: bool = False     # 'Timeout' matches 'timeout'
    pad_zip: bool = False               # '501' becomes '00501'

    def at(self, as_of: _dt.date) -> "Rules":
        """The same rules evaluated as of another date."""
        return dataclasses.replace(self, as_of=as_of)


AS_WRITTEN = Rules()

CORRECTED = Rules(
    strip_thousands=True,
    keep_amount_sign=True,
    lenient_gender=True,
    strict_credit_band=True,
    inclusive_coordinates=True,
    lenient_month_year=True,
    ignore_error_case=True,
    pad_zip=True,
)

PRESETS = {"as_written": AS_WRITTEN, "corrected": CORRECTED}
