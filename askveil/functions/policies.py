"""De-identification policies that use field rules to turn answers into shareable values.

A policy runs in two steps. ``treatment`` resolves the transformation once per rule, before the
registry is joined to the responses. ``protect`` then applies it once per answer.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, ifnull, isnull, lit, sha2, when

from askveil.functions import rules
from askveil.functions.arrays import Expression
from askveil.functions.generalize import BY_FIELD_TYPE, BY_GRANULARITY

# Placeholders for suppressed values.
REDACTED = "[REDACTED]"
GENERALIZED = "[GENERALIZED]"
MASK = "****"


def hash_value(value: Column, salt: Column | None = None) -> Column:
    """Return the SHA-256 hash of the exact text as 64 hex digits.

    This is pseudonymization, not anonymization: without a secret ``salt``, the hash is
    vulnerable to dictionary attacks.
    """
    return sha2(value if salt is None else concat(salt, value), 256)


@dataclass(frozen=True, eq=False)
class Policy:
    """A de-identification strategy for interpreting and applying field rules.

    Attributes:
        method: Maps a rule to ``none``, ``hash``, ``generalize``, ``redact``, ``mask``, ``remove``
            or ``encrypt``. Encrypted values are stored separately and redacted in shared data.
        precision: Maps a rule to a key in ``generalizers``.
        generalizers: The supported generalization functions, keyed by precision.
        uses_replacement: Whether a rule may specify custom redaction text.
        blanks_misfits: Whether values that a generalizer cannot parse are replaced with a
            placeholder instead of passed through.
        hides_respondent: Whether the respondent's address is redacted in curated records.
    """

    method: Expression
    precision: Expression
    generalizers: Mapping[str, Expression]
    uses_replacement: bool = False
    blanks_misfits: bool = False
    hides_respondent: bool = False

    def treatment(self, rule: Column) -> dict[str, Column]:
        """Resolve a rule to its ``method``, ``precision`` and ``stand_in`` (placeholder)."""
        method = self.method(rule)
        precision = self.precision(rule)
        should_generalize = method == "generalize"
        redaction_text = lit(REDACTED)
        if self.uses_replacement:
            redaction_text = ifnull(rule["replacement"], redaction_text)
        needs_fallback = should_generalize
        if not self.blanks_misfits:
            needs_fallback &= ~rules.is_flag_set(precision.isin(*self.generalizers))
        placeholder = (
            when(method.isin("redact", "remove", "encrypt"), redaction_text)
            .when(method == "mask", MASK)
            .when(needs_fallback, GENERALIZED)
        )
        return {
            "method": method,
            "precision": when(should_generalize, precision),
            "stand_in": placeholder,
        }

    def protect(
        self, value: Column, treatment: Column, salt: Column | None = None
    ) -> Column:
        """De-identify a value using a struct of the fields returned by ``treatment``.

        A null struct leaves the value unchanged.
        """
        method = treatment["method"]
        precision = treatment["precision"]
        result = when(method == "none", value).when(
            method == "hash", hash_value(value, salt)
        )
        for name, generalize in self.generalizers.items():
            result = result.when(precision == name, generalize(value))
        return coalesce(result, treatment["stand_in"], value)


def _field_type(rule: Column) -> Column:
    return rule["field_type"]


def _granularity(rule: Column) -> Column:
    return rule["granularity"]


def _granularity_or_field_type(rule: Column) -> Column:
    granularity = rule["granularity"]
    field_type = rule["field_type"]
    use_field_type = isnull(granularity) & field_type.isin(*BY_FIELD_TYPE)
    return when(granularity.isin(*BY_GRANULARITY), granularity).when(
        use_field_type, field_type
    )


def _standard_method(rule: Column) -> Column:
    method = rule["deid_method"]
    is_applicable = rule["contains_phi"] & method.isin("hash", "redact", "generalize")
    return when(is_applicable, method).otherwise("none")


def _blanking_method(rule: Column) -> Column:
    method = rule["deid_method"]
    return when(method.isin("redact", "mask", "remove"), method).otherwise(
        _standard_method(rule)
    )


def _granular_method(rule: Column) -> Column:
    method = rule["deid_method"]
    return when(method == "generalize", method).otherwise(_standard_method(rule))


def _fail_closed_method(rule: Column) -> Column:
    method = rule["deid_method"]
    return (
        when(~rules.is_sensitive(rule), "none")
        .when(method.isin("hash", "generalize", "mask", "remove"), method)
        .otherwise("redact")
    )


def _guided_method(rule: Column) -> Column:
    method = rules.resolved_method(rule)
    return (
        when(method.isin(*rules.PROTECTING_METHODS), method)
        .when(rules.is_sensitive(rule), "redact")
        .otherwise("none")
    )


STANDARD = Policy(_standard_method, _field_type, BY_FIELD_TYPE)
"""Hashes, redacts or generalizes as specified by PHI rules. All other values pass through."""

BLANKING = Policy(_blanking_method, _field_type, BY_FIELD_TYPE, uses_replacement=True)
"""``STANDARD`` plus masking, removal and custom redaction text, regardless of the PHI flag."""

GRANULAR = Policy(_granular_method, _granularity, BY_GRANULARITY, blanks_misfits=True)
"""Like ``STANDARD``, but generalizes to the granularity specified by each rule."""

FAIL_CLOSED = Policy(
    _fail_closed_method,
    _field_type,
    BY_FIELD_TYPE,
    blanks_misfits=True,
    hides_respondent=True,
)
"""Suppresses any sensitive value that its rule fails to de-identify."""

GUIDED = Policy(
    _guided_method,
    _granularity_or_field_type,
    BY_FIELD_TYPE | BY_GRANULARITY,
    uses_replacement=True,
    blanks_misfits=True,
    hides_respondent=True,
)
"""Fails closed and honors all rule settings, using the suggested method when none is specified."""

POLICIES = {
    "standard": STANDARD,
    "blanking": BLANKING,
    "granular": GRANULAR,
    "fail-closed": FAIL_CLOSED,
    "guided": GUIDED,
}
