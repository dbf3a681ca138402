"""String normalization for labels and contact details."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from smeltery.functions.sql import literal

_EMAIL_PATTERN = r"^[^@ ]++@[^@ .]++(?:\.[^@ .]++)++\z"


def ascii_lower(text: str, deleting: str = "") -> str:
    """Lowercase A-Z and remove any characters listed in ``deleting``."""
    return (
        f"translate({text}, {literal(ascii_uppercase + deleting)}, '{ascii_lowercase}')"
    )


def extract_digits(text: str) -> str:
    """Remove all characters except the digits 0-9."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def normalize_whitespace(text: str) -> str:
    """Trim the string and collapse each run of whitespace to a single space."""
    return rf"trim(regexp_replace({text}, r'[ \t\n\r]+', ' '))"


def normalize_label(text: str) -> str:
    """Normalize a label for matching: lowercase it and remove spaces, tabs, ``_`` and ``-``."""
    return ascii_lower(text, deleting=" \t_-")


def normalize_name(text: str) -> str:
    """Normalize a name for matching: lowercase it and remove ASCII punctuation and whitespace."""
    return ascii_lower(rf"regexp_replace({text}, r'[\p{{ASCII}}&&[^A-Za-z0-9]]+', '')")


def clean_email(text: str) -> str:
    """Trim and lowercase an email address; null unless it has the form ``name@host.domain``."""
    return (
        f"regexp_substr({ascii_lower(normalize_whitespace(text))}, r'{_EMAIL_PATTERN}')"
    )


def clean_phone(text: str) -> str:
    """Extract the digits of a phone number; null unless it has 7 to 15 digits."""
    return f"regexp_substr({extract_digits(text)}, '^[0-9]{{7,15}}$')"


def ordinal_encode(text: str, levels: Sequence[str]) -> str:
    """Encode the string as its 1-based index in ``levels``; 0 for null or unknown values."""
    when_clauses = " ".join(
        f"WHEN {literal(level)} THEN {index}" for index, level in enumerate(levels, 1)
    )
    return f"CASE {text} {when_clauses} ELSE 0 END"
