"""Identify the language of web pages from their text, markup and URL.

By Bayes' rule, a language's posterior probability is proportional to the product of three terms:

- the likelihood of the page's text;
- the likelihood of the language declared in its markup, estimated from how often each declaration
  agrees with the text, so that a tag hardcoded by templates carries little weight;
- a prior from the other pages on its host. The host is smoothed towards the rest of the domain, the
  domain towards the rest of the TLD, and the TLD towards the whole crawl and the languages of its
  country. No page is counted twice or contributes to its own prior.

The text likelihood dominates for long texts, while short and empty ones rely on the other terms.
Pages are scanned once; after that only a few numbers per page are shuffled, and skewed hosts are
salted.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    col,
    create_map,
    element_at,
    exp,
    greatest,
    ifnull,
    isnotnull,
    lit,
    log,
    split,
    transform,
    try_element_at,
    when,
    zip_with,
)

from askveil.llm import web
from askveil.llm.language_profiles import LanguageProfiles
from askveil.llm.ragged import matrix_to_list_array
from askveil.llm.tasks import map_values, sanitize_text
from askveil.plans.joins import join_lookup
from askveil.plans.staging import evaluate_once, materialize

UNDETERMINED = "und"

# Pseudocount, in pages, that each level of the hierarchy gives to its parent's distribution.
SMOOTHING = 5.0

# Priors, updated by the observed pages: how often a declared language is correct, and the fraction
# of pages under a country-code TLD that are in one of that country's languages.
DECLARATION_TRUST = 0.9
COUNTRY_TRUST = 0.7

# Maps each language to the TLDs of countries where it is widely written.
COUNTRY_SUFFIXES = {
    "ar": "ae dz eg jo ma sa",
    "de": "at ch de li",
    "en": "au ca ie in nz uk us za",
    "es": "ar cl es mx pe uy ve",
    "fr": "be ca ch fr lu sn",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "by ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "zh": "cn hk tw",
}

_DOMAIN_LEVELS = ("suffix", "domain", "host")


def identify_languages(
    pages: DataFrame, profiles: LanguageProfiles, smoothing: float = SMOOTHING
) -> DataFrame:
    """Predict a language for each row of ``page_id``, ``url`` and ``html``.

    Other columns are ignored. Missing signals, such as null markup, a null or unparseable URL, or a
    declared language without a profile, favour no language. Duplicate rows count as separate pages.
    Ties are broken alphabetically. If there are no profiles, every page is ``und``.

    Returns:
        One row per input row with ``page_id``, ``host``, ``declared``; ``text_language``, the
        text-only prediction, if any; the combined prediction, ``language``; and its posterior
        probability, ``confidence``.
    """
    languages = profiles.languages
    if not languages:
        return pages.select("page_id", *_extract_language_signals()).withColumns(
            {
                "text_language": lit(None).cast("string"),
                "language": lit(UNDETERMINED),
                "confidence": lit(0.0),
            }
        )
    features = materialize(_read(pages, profiles))
    global_prior, declaration_log_likelihoods = _compute_crawl_statistics(
        features, languages, smoothing
    )
    host_counts = materialize(
        _compute_smoothed_host_counts(features, languages, global_prior, smoothing)
    )
    joined = join_lookup(features, host_counts, ["host"], "left", salt=None)

    # The prior need not sum to one, since the posterior is normalized.
    prior = ifnull(
        _subtract_clamped(col("counts"), col("votes")), _vector_literal(global_prior)
    )
    declaration_scores = ifnull(
        try_element_at(
            _vector_map_literal(declaration_log_likelihoods), col("declared")
        ),
        _vector_literal(np.zeros(len(languages))),
    )
    log_prior = transform(prior, lambda weight: log(weight + 1e-12))
    scored = evaluate_once(
        joined,
        total=_add_vectors(
            col("evidence"), _add_vectors(declaration_scores, log_prior)
        ),
    )
    return _with_softmax(scored, "total").select(
        "page_id",
        "host",
        "declared",
        "text_language",
        _most_likely_language("total", languages).alias("language"),
        array_max("shares").alias("confidence"),
    )


def _extract_language_signals() -> tuple[Column, Column]:
    declared = web.extract_declared_language(sanitize_text("html"))
    return web.extract_host(sanitize_text("url")).alias("host"), declared.alias(
        "declared"
    )


def _read(pages: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Extract page features. ``votes`` holds text-only probabilities, or zeros if uninformative."""
    broadcast_profiles = pages.sparkSession.sparkContext.broadcast(profiles)
    log_likelihoods = map_values(
        pages.sparkSession,
        web.extract_page_text(sanitize_text("html")),
        lambda texts: matrix_to_list_array(broadcast_profiles.value.evidence(texts)),
        "array<double>",
    )
    features = _with_softmax(
        pages.select(
            "page_id", *_extract_language_signals(), log_likelihoods.alias("evidence")
        ),
        "evidence",
    )
    is_informative = array_min("evidence") < 0
    return features.withColumns(
        {
            "domain": web.extract_registered_domain(col("host")),
            "suffix": web.extract_tld(col("host")),
            "text_language": when(
                is_informative, _most_likely_language("evidence", profiles.languages)
            ),
            "votes": _scale_vector(col("shares"), is_informative.cast("double")),
        }
    ).drop("shares")


def _compute_crawl_statistics(
    features: DataFrame, languages: Sequence[str], smoothing: float
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the crawl's language distribution and each declaration's log-likelihood per language.

    Only one row per known language is collected to the driver.
    """
    num_languages = len(languages)
    known_declaration = when(col("declared").isin(*languages), col("declared"))
    votes_by_declaration = dict(
        features.groupBy(known_declaration)
        .agg(_sum_vectors("votes", num_languages))
        .collect()
    )
    global_counts = sum(
        map(np.array, votes_by_declaration.values()), np.ones(num_languages)
    )

    declaration_prior = (
        DECLARATION_TRUST * np.eye(num_languages)
        + (1 - DECLARATION_TRUST) / num_languages
    )
    counts = (
        np.array(
            [
                votes_by_declaration.get(language, np.zeros(num_languages))
                for language in languages
            ]
        )
        + smoothing * declaration_prior
    )
    log_likelihoods = np.log(counts / counts.sum(axis=0))
    return global_counts / global_counts.sum(), dict(
        zip(languages, log_likelihoods, strict=True)
    )


def _compute_smoothed_host_counts(
    features: DataFrame,
    languages: Sequence[str],
    global_prior: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Count pages per host and language, adding ``smoothing`` pseudocounts from parent levels."""
    num_languages = len(languages)
    pages_with_host = features.filter(isnotnull("host")).fillna({"suffix": ""})
    host_counts = materialize(
        pages_with_host.groupBy(*_DOMAIN_LEVELS).agg(
            _sum_vectors("votes", num_languages).alias("of_host")
        )
    )
    domain_counts = host_counts.groupBy("domain").agg(
        _sum_vectors("of_host", num_languages).alias("of_domain")
    )
    suffix_counts = host_counts.groupBy("suffix").agg(
        _sum_vectors("of_host", num_languages).alias("of_suffix")
    )
    hierarchy = join_lookup(
        host_counts, materialize(suffix_counts), ["suffix"], "inner", salt="host"
    )
    hierarchy = join_lookup(hierarchy, domain_counts, ["domain"], "inner", salt="host")

    country_prior = try_element_at(
        _country_priors(languages, global_prior), col("suffix")
    )
    prior = ifnull(country_prior, _vector_literal(global_prior))
    for level, child_level in (("suffix", "domain"), ("domain", "host")):
        sibling_counts = _subtract_clamped(col(f"of_{level}"), col(f"of_{child_level}"))
        hierarchy = evaluate_once(
            hierarchy,
            **{
                f"by_{level}": _add_vectors(
                    sibling_counts, _scale_vector(prior, smoothing)
                )
            },
        )
        hierarchy = evaluate_once(
            hierarchy, **{f"in_{level}": _total(col(f"by_{level}"))}
        )
        prior = _scale_vector(col(f"by_{level}"), 1 / col(f"in_{level}"))
    return hierarchy.select(
        "host",
        _add_vectors(col("of_host"), _scale_vector(prior, smoothing)).alias("counts"),
    )


def _country_priors(languages: Sequence[str], global_prior: np.ndarray) -> Column:
    language_masks: dict[str, np.ndarray] = {}
    for language, one_hot in zip(languages, np.eye(len(languages)), strict=True):
        for suffix in COUNTRY_SUFFIXES.get(language, "").split():
            language_masks[suffix] = language_masks.get(suffix, 0) + one_hot
    return _vector_map_literal(
        {
            suffix: COUNTRY_TRUST * mask / mask.sum()
            + (1 - COUNTRY_TRUST) * global_prior
            for suffix, mask in language_masks.items()
        }
    )


def _with_softmax(rows: DataFrame, logits_col: str) -> DataFrame:
    """Add a ``shares`` column containing the softmax of ``logits_col``."""
    rows = evaluate_once(rows, _peak=array_max(logits_col))
    weights = transform(logits_col, lambda value: exp(value - col("_peak")))
    rows = evaluate_once(rows, _sum=_total(weights))
    return rows.withColumn("shares", _scale_vector(weights, 1 / col("_sum"))).drop(
        "_peak", "_sum"
    )


def _most_likely_language(scores_col: str, languages: Sequence[str]) -> Column:
    position = array_position(scores_col, array_max(scores_col))
    return element_at(lit(list(languages)), position.cast("int"))


def _vector_literal(values: np.ndarray) -> Column:
    return split(lit(",".join(map(repr, values.tolist()))), ",").cast("array<double>")


def _vector_map_literal(vectors: dict[str, np.ndarray]) -> Column:
    entries = (
        part
        for key, values in vectors.items()
        for part in (lit(key), _vector_literal(values))
    )
    return create_map(*entries).cast("map<string, array<double>>")


def _sum_vectors(column: str, size: int) -> Column:
    return array(*(F.sum(col(column)[i]) for i in range(size)))


def _total(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, value: acc + value)


def _add_vectors(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def _subtract_clamped(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: greatest(a - b, lit(0.0)))


def _scale_vector(vector: Column, factor: Column | float) -> Column:
    return transform(vector, lambda value: value * factor)
