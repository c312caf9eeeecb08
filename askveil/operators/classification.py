"""Classify question titles as PHI using keywords or a model trained on existing rules.

The classifier is multinomial naive Bayes with uniform priors. Its parameters are counts, so
training is a single aggregation, the model is stored as a table of any size, and the model for a
held-out fold is obtained by subtracting that fold's counts from the totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    col,
    concat,
    count,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    get,
    inline,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from askveil.functions.arrays import bind, record
from askveil.functions.rules import (
    DIRECT_IDENTIFIER,
    QUASI_IDENTIFIER,
    SENSITIVITY_LEVELS,
    is_phi,
)
from askveil.functions.text import build_phrase_pattern, ascii_lower
from askveil.operators.registry import explode_rules
from askveil.plans.joins import join_lookup
from askveil.plans.ordered import with_row_number
from askveil.plans.staging import materialize

# Maps each label to its sensitivity level and title keywords.
PHI_KEYWORDS = {
    "name": (DIRECT_IDENTIFIER, ["name"]),
    "mrn": (DIRECT_IDENTIFIER, ["mrn"]),
    "phone": (DIRECT_IDENTIFIER, ["phone"]),
    "ssn": (DIRECT_IDENTIFIER, ["ssn"]),
    "email": (DIRECT_IDENTIFIER, ["email", "e-mail"]),
    "dob": (QUASI_IDENTIFIER, ["dob", "date of birth"]),
    "postal": (QUASI_IDENTIFIER, ["postal code", "postcode"]),
    "admission": (QUASI_IDENTIFIER, ["admission date"]),
}

NUM_FOLDS = 5
SMOOTHING = 0.1

# Sentinel fold for texts scored by the model trained on all examples.
_NO_FOLD = -1


def match_keywords(
    questions: DataFrame,
    keywords: Mapping[str, tuple[str, Sequence[str]]] = PHI_KEYWORDS,
) -> DataFrame:
    """Return one row per question and ``label`` with a whole-word keyword match in ``title``."""
    matches = (
        when(
            col("title").rlike(
                f"(?<![A-Za-z0-9]){build_phrase_pattern(words)}(?![A-Za-z0-9])"
            ),
            record(label=lit(label), sensitivity=lit(level)),
        )
        for label, (level, words) in keywords.items()
    )
    return questions.select("*", inline(array_compact(array(*matches))))


def _extract_features(text: Column) -> Column:
    """Explode text into distinct features: unigrams, bigrams and the full text."""

    def build_features(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams), array(concat(lit("="), text)))

    words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return explode(array_distinct(bind(words, build_features))).alias("feature")


def _compute_posteriors(
    examples: DataFrame, texts: DataFrame, labels: Sequence[object]
) -> DataFrame:
    """Compute each text's out-of-fold posterior probability per label, as ``chances``.

    Args:
        examples: Training rows with ``fold`` (0 to ``NUM_FOLDS - 1``), ``text`` and ``label``.
        texts: Distinct ``fold`` and ``text`` pairs to score.
        labels: Class labels, in the order of the ``chances`` array.
    """
    # For each feature, the model stores a flattened label-by-fold matrix of counts.
    cell_indexes = range(len(labels) * NUM_FOLDS)
    cell_index = (
        array_position(lit(list(labels)), col("label")) * NUM_FOLDS
        - NUM_FOLDS
        + col("fold")
    )
    count_exprs = (
        f"coalesce(sum(count) FILTER (WHERE cell = {i}), 0)" for i in cell_indexes
    )
    model = materialize(
        examples.groupBy(cell_index.alias("cell"), "text")
        .count()
        .select("cell", "count", _extract_features(col("text")))
        .groupBy("feature")
        .agg(array(*map(expr, count_exprs)).alias("counts"))
    )
    totals = model.selectExpr(
        *(f"zeroifnull(sum(counts[{i}]))" for i in cell_indexes)
    ).first()

    def sum_out_of_fold(counts: Column, label_index: int) -> Column:
        label_counts = F.slice(counts, label_index * NUM_FOLDS + 1, NUM_FOLDS)
        label_total = aggregate(
            label_counts, lit(0).cast("bigint"), lambda acc, n: acc + n
        )
        return label_total - zeroifnull(get(label_counts, "fold"))

    label_indexes = range(len(labels))
    feature_counts = join_lookup(
        texts.select("fold", "text", _extract_features(col("text"))),
        model,
        ["feature"],
        "left",
        salt="text",
    ).select(
        "fold",
        "text",
        *(sum_out_of_fold(col("counts"), i).alias(f"seen_{i}") for i in label_indexes),
        *(
            sum_out_of_fold(lit(list(totals)), i).alias(f"total_{i}")
            for i in label_indexes
        ),
    )

    # Smooth each label's feature rate towards the pooled rate so that unseen features favour no
    # label. Sum as decimals to keep the result independent of row order.
    pooled_rate = try_divide(
        sum(col(f"seen_{i}") for i in label_indexes),
        sum(col(f"total_{i}") for i in label_indexes),
    )

    def log_likelihood(i: int) -> Column:
        rate = (
            zeroifnull(try_divide(f"seen_{i}", f"total_{i}")) + SMOOTHING * pooled_rate
        )
        return zeroifnull(F.sum(ln(rate).cast("decimal(18,9)"))).cast("double")

    def normalize(weights: Column) -> Column:
        total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
        return transform(weights, lambda weight: weight / total)

    weights = transform("scores", lambda score: exp(score - array_max("scores")))
    return (
        feature_counts.groupBy("fold", "text")
        .agg(array(*map(log_likelihood, label_indexes)).alias("scores"))
        .select("fold", "text", bind(weights, normalize).alias("chances"))
    )


def _with_posteriors(
    rows: DataFrame, examples: DataFrame, labels: Sequence[object]
) -> DataFrame:
    """Add posteriors as ``chances``, scoring each distinct ``fold`` and ``text`` pair once."""
    join_keys = ["fold", "text"]
    posteriors = _compute_posteriors(
        examples, rows.select(*join_keys).distinct(), labels
    )
    return join_lookup(rows, posteriors, join_keys, "inner", salt="form_id")


def _get_rules_with_text(forms: DataFrame) -> DataFrame:
    rules = explode_rules(forms).filter("rule.question_text <> ''")
    return rules.withColumn("text", ascii_lower(col("rule.question_text")))


def cross_validate_phi(forms: DataFrame) -> DataFrame:
    """Return out-of-fold PHI scores for rules with question text, with folds grouped by form."""
    rules = materialize(
        _get_rules_with_text(forms).select(
            "form_id", "question_id", "text", is_phi(col("rule")).alias("label")
        )
    )
    form_hashes = rules.select("form_id", xxhash64("form_id").alias("draw")).distinct()
    folds = with_row_number(form_hashes, ["draw", "form_id"], "number").select(
        "form_id", pmod("number", lit(NUM_FOLDS)).cast("int").alias("fold")
    )
    examples = materialize(rules.join(folds, "form_id"))
    return _with_posteriors(examples, examples, [True, False]).selectExpr(
        "form_id",
        "question_id",
        "label",
        "fold",
        "chances[0] AS score",
        "chances[0] >= 0.5D AS predicted",
    )


def evaluate_predictions(scores: DataFrame) -> DataFrame:
    """Compute precision and recall for ``cross_validate_phi``, per fold and overall (null fold)."""
    true_positives = count_if(col("label") & col("predicted"))
    return scores.rollup("fold").agg(
        count("*").alias("examples"),
        try_divide(true_positives, count_if("predicted")).alias("precision"),
        try_divide(true_positives, count_if("label")).alias("recall"),
    )


def suggest_sensitivity(questions: DataFrame, forms: DataFrame) -> DataFrame:
    """Predict each question's sensitivity from its ``title``. Ties go to the stricter level."""
    examples = (
        _get_rules_with_text(forms)
        .select(lit(0).alias("fold"), "text", col("rule.sensitivity").alias("label"))
        .filter(col("label").isin(*SENSITIVITY_LEVELS))
    )
    scoring_input = materialize(
        questions.withColumns(
            {"fold": lit(_NO_FOLD), "text": ascii_lower(col("title"))}
        )
    )
    confidence = array_max("chances")
    best_position = array_position("chances", confidence).cast("int")
    return _with_posteriors(scoring_input, examples, SENSITIVITY_LEVELS).select(
        *questions.columns,
        element_at(lit(list(SENSITIVITY_LEVELS)), best_position).alias(
            "suggested_sensitivity"
        ),
        confidence.alias("confidence"),
    )
