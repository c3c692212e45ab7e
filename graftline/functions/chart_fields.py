"""Rules for extracting ``Label: value`` fields from donor chart text.

``LENIENT_RULES`` accepts whatever follows a label, which is how the warehouse has always been loaded.
``STRICT_RULES`` prevents three false matches: reading the ``ID`` in ``Recipient ID`` as the donor ID, filling a blank
field from the next line, and reading a word as a code (``Unknown`` as blood group U, ``missing`` as male).
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, substr

from graftline.functions.cells import strip

_SPACE = r"\p{IsWhite_Space}"
_INLINE_SPACE = rf"[{_SPACE}&&[^\n]]"
_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}])"
_LINE_START = rf"(?<![^\n]){_INLINE_SPACE}*+"
_LABEL_ON_LATER_LINE = rf"{_INLINE_SPACE}*+\n{_SPACE}*+[A-Za-z ]++:"

_IDENTIFIER = r"[A-Za-z0-9_-]+"
_REST_OF_LINE = r"[^\n]+"


@dataclass(frozen=True)
class FieldRule:
    """Extraction rule for one field. Labels and values are Java regular expressions, matched ignoring ASCII case."""

    labels: tuple[str, ...]
    """Labels in priority order. The first one followed by a colon and a valid value anywhere in the text is used."""
    value: str
    blank_after: tuple[str, ...] = ()
    """Labels that match even without a value, leaving the field empty instead of falling back to the next label."""
    guard_next_line: bool = False
    """Whether to reject a value on a later line when that line has its own label."""

    def pattern(self, label: str) -> str:
        """Build the regex for one label. The capture group includes the colon to distinguish a blank from no match."""
        value_regex = rf"{_SPACE}*+(?:{self.value})"
        blank_regex = rf"{_SPACE}*+\z"
        if self.guard_next_line:
            value_regex = rf"(?!{_LABEL_ON_LATER_LINE}){value_regex}"
            blank_regex = rf"{blank_regex}|(?={_LABEL_ON_LATER_LINE})"
        return (
            rf"(?i){label}(:(?:{value_regex}|{blank_regex}))"
            if label in self.blank_after
            else rf"(?i){label}(:{value_regex})"
        )


ChartRules = Mapping[str, FieldRule]

# Each field's chart labels, in priority order, and its value pattern.
LENIENT_RULES: ChartRules = {
    "donor": FieldRule(
        ("Donor ID", _WORD_START + "ID", "Donor Identifier"), _IDENTIFIER
    ),
    "birth": FieldRule(("Date of Birth", _WORD_START + "DOB"), _REST_OF_LINE),
    "sex": FieldRule(("Sex",), "Male|Female|M|F"),
    "blood_type": FieldRule(
        ("Blood Type", "ABO Group", "Blood Group"), "[A-Za-z]B?[+-]?"
    ),
    "rh": FieldRule(("Rh", "Rh Factor"), "Positive|Negative|Pos|Neg|[+-]"),
    "cause": FieldRule(
        ("Cause of Death", _WORD_START + "COD"),
        _REST_OF_LINE,
        blank_after=("Cause of Death",),
    ),
    "recipient": FieldRule(("Recipient ID",), _IDENTIFIER),
    "transplant": FieldRule(("Date of Transplant", "Date of Trans"), _REST_OF_LINE),
}


def _with_next_line_guard(field: str, rule: FieldRule) -> FieldRule:
    if field == "donor":
        rule = replace(
            rule, labels=("Donor ID", "Donor Identifier", _LINE_START + "ID")
        )
    if field in ("sex", "blood_type", "rh"):
        rule = replace(rule, value=f"(?:{rule.value}){_WORD_END}")
    return replace(rule, guard_next_line=True)


STRICT_RULES: ChartRules = {
    field: _with_next_line_guard(field, rule) for field, rule in LENIENT_RULES.items()
}


def extract_field(text: Column, rule: FieldRule) -> Column:
    """Extract and strip a field's value. Return an empty string for a blank field, or null if no label matches."""
    matches = (
        nullif(regexp_extract(text, rule.pattern(label), 1), lit(""))
        for label in rule.labels
    )
    return strip(substr(coalesce(*matches), lit(2)))
