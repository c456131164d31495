"""SSN detector patterns.

Each pattern is kept exactly as written for Python's `re` module, whose semantics on
`str` define what counts as a match (Unicode `\\d`, `\\s`, `\\w`, `\\b`). Spark runs
them through Java regular expressions, so `java_pattern` rewrites the escapes that
differ between the two dialects; everything else is shared syntax.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from blackbar.functions.regex import to_java

# The "prefixed" detector of the PDF redactor: two letters, then 3-2-4 digits, each
# separator an optional hyphen or white space, with a look-ahead for the whole number.
PREFIXED = r"\b[A-Za-z]{2}(?=[-\s]?\d{3}[-\s]?\d{2}[-\s]?\d{4}\b)[-\s]?\d{3}[-\s]?\d{2}[-\s]?\d{4}\b"

# The "form" detector of the image redactor: agency prefixes AP, A&P, NC, NX, NR, NL
# before 3-2-4 digits; or hyphenated 3-2-4 digits; or nine digits. The area may not
# be 000, 666, or start with 9 (the class [9..] also excludes a dot).
FORM = r"\b(AP|A&P|NC|NX|NR|NL)\d{3}-?\d{2}-?\d{4}|((?!000|666|[9..])\d{3}-\d{2}-\d{4})|(?!000|666|[9..])\d{9}\b"

# Inactive variants that were tried for the two detectors, in the order written.
PREFIXED_STRICT_BOUNDARIES = r"\b[A-Za-z]{2}(?:[-\s]?\d{3}[-\s]?\d{2}[-\s]?\d{4})\b"
PREFIXED_INDEPENDENT_SEPARATORS = r"\b[A-Za-z]{2}[-\s]?\d{3}[-\s]?\d{2}[-\s]?\d{4}\b"
STRICT_AREA_SAME_SEPARATOR = (
    r"\b(?!000|666|9\d{2})([0-8]\d{2}|7([0-6]\d|7[012]))([-\s]?)(?!00)\d{2}\3(?!0000)\d{4}\b"
)
OPTIONAL_PREFIX_SAME_SEPARATOR = (
    r"\b(?:[A-Za-z]{2}[-\s]?)?(?!000|666|9\d{2})([0-8]\d{2}|7([0-6]\d|7[012]))([-\s]?)(?!00)\d{2}\3(?!0000)\d{4}\b"
)
OPTIONAL_PREFIX_FREE_SEPARATOR = (
    r"\b(?:[A-Za-z]{2}[-\s]?)?(?!000|666|9\d{2})([0-8]\d{2}|7([0-6]\d|7[012]))([-\s]?)(?!00)\d{2}(?:[-\s]?)(?!0000)\d{4}\b"
)
FORM_SPACED = (
    r"\b(AP|A&P|NC|NX|NR|NL)\d{3}-?\s?\d{2}-?\s?\d{4}|((?!000|666|[9..])\d{3}-\d{2}-\d{4})|(?!000|666|[9..])\d{9}\b"
)

# Four decimal digits in a row: every pattern above ends in \d{4} (or \d{9}), so a
# text without such a run cannot match and skips the full pattern.
FOUR_DIGITS = r"\p{Nd}{4}"


@dataclass(frozen=True)
class SsnPattern:
    """A named detector pattern with its Spark (Java) form and a lossless prefilter."""

    name: str
    python_pattern: str
    prefilter: str | None = None
    entity_type: str = "SSN"
    java_pattern: str = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "java_pattern", to_java(self.python_pattern))


PREFIXED_SSN = SsnPattern("prefixed", PREFIXED, FOUR_DIGITS)
FORM_SSN = SsnPattern("form", FORM, FOUR_DIGITS)

ACTIVE = {p.name: p for p in (PREFIXED_SSN, FORM_SSN)}

VARIANTS = {
    p.name: p
    for p in (
        SsnPattern("prefixed_strict_boundaries", PREFIXED_STRICT_BOUNDARIES, FOUR_DIGITS),
        SsnPattern("prefixed_independent_separators", PREFIXED_INDEPENDENT_SEPARATORS, FOUR_DIGITS),
        SsnPattern("strict_area_same_separator", STRICT_AREA_SAME_SEPARATOR, FOUR_DIGITS),
        SsnPattern("optional_prefix_same_separator", OPTIONAL_PREFIX_SAME_SEPARATOR, FOUR_DIGITS),
        SsnPattern("optional_prefix_free_separator", OPTIONAL_PREFIX_FREE_SEPARATOR, FOUR_DIGITS),
        SsnPattern("form_spaced", FORM_SPACED, FOUR_DIGITS),
    )
}


def pattern(name: str) -> SsnPattern:
    """Look up an active or variant pattern by name."""
    if name in ACTIVE:
        return ACTIVE[name]
    if name in VARIANTS:
        return VARIANTS[name]
    raise KeyError(f"unknown SSN pattern {name!r}; known: {sorted(ACTIVE) + sorted(VARIANTS)}")
