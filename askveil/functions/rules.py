"""Column expressions for evaluating field rules. Rules are passed as struct columns."""

from pyspark.sql import Column
from pyspark.sql.functions import ifnull, isnull, lit, when

from askveil.functions.text import empty_to_null

DIRECT_IDENTIFIER = "direct_identifier"
QUASI_IDENTIFIER = "quasi_identifier"
NON_SENSITIVE = "non_sensitive"
SENSITIVITY_LEVELS = (DIRECT_IDENTIFIER, QUASI_IDENTIFIER, NON_SENSITIVE)

PROTECTING_METHODS = ("hash", "redact", "generalize", "encrypt", "mask", "remove")


def is_flag_set(flag: Column) -> Column:
    """Return the flag, treating null as false."""
    return ifnull(flag, lit(False))


def is_phi(rule: Column) -> Column:
    """Return whether the field is marked as PHI."""
    return is_flag_set(rule["contains_phi"])


def is_sensitive(rule: Column) -> Column:
    """Return whether the field is marked as PHI, a direct identifier or a quasi-identifier."""
    return is_phi(rule) | is_flag_set(
        rule["sensitivity"].isin(DIRECT_IDENTIFIER, QUASI_IDENTIFIER)
    )


def lacks_method(rule: Column) -> Column:
    """Return whether a PHI field has no de-identification method, which blocks activation."""
    return is_phi(rule) & isnull(empty_to_null(rule["deid_method"]))


def lacks_known_method(rule: Column) -> Column:
    """Return whether a PHI field has no supported de-identification method."""
    return is_phi(rule) & ~is_flag_set(rule["deid_method"].isin(*PROTECTING_METHODS))


def sensitivity(rule: Column) -> Column:
    """Return the sensitivity level, inferring it from the PHI flag if missing or unrecognized."""
    declared_level = rule["sensitivity"]
    return (
        when(declared_level.isin(*SENSITIVITY_LEVELS), declared_level)
        .when(rule["contains_phi"], DIRECT_IDENTIFIER)
        .otherwise(NON_SENSITIVE)
    )


def suggested_method(rule: Column) -> Column:
    """Suggest a de-identification method from the field's sensitivity and analytics needs."""
    level = sensitivity(rule)
    direct_method = when(rule["link_records"], "hash").when(
        rule["need_original"], "encrypt"
    )
    quasi_method = when(rule["need_aggregates"], "generalize")
    return (
        when(level == DIRECT_IDENTIFIER, direct_method.otherwise("redact"))
        .when(level == QUASI_IDENTIFIER, quasi_method.otherwise("redact"))
        .otherwise("none")
    )


def resolved_method(rule: Column) -> Column:
    """Return the rule's configured method, falling back to the suggested method."""
    return ifnull(empty_to_null(rule["deid_method"]), suggested_method(rule))
