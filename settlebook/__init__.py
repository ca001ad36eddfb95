"""Monthly accounting close for marketplace settlement reports, on Apache Spark."""

from settlebook.periods import ALL_TIME, Period
from settlebook.profiles import CA, PROFILES, US, DateForm, Measures, Profile
from settlebook.validation import InputError

__all__ = [
    "ALL_TIME",
    "CA",
    "PROFILES",
    "US",
    "DateForm",
    "InputError",
    "Measures",
    "Period",
    "Profile",
]
