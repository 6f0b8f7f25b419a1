"""Predict an establishment's division from its trade names with bag-of-words naive Bayes.

The model is a table of word and division counts. It grows with the vocabulary, so it stays
distributed and is applied with a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtrail.functions.codes import clean_primary_code, division_of
from regtrail.functions.keys import company_of
from regtrail.operators.records import filter_records_with_valid_key
from regtrail.operators.skew import spread_join
from regtrail.storage.scratch import materialize

# Hold out one in this many companies. Branches often share a name, so splitting them would leak.
HOLDOUT_MODULUS = 5
# Pseudocount added to every word, distributed across divisions in proportion to their priors.
SMOOTHING = 1.0


def predict_divisions(records: DataFrame) -> DataFrame:
    """Return ``cnpj, division, is_test, predicted_division`` for each named key in one dump.

    ``division`` comes from the registered primary code. Held-out and unlabelled keys are scored but
    excluded from training. Names with only out-of-vocabulary words get the most frequent division.
    """
    words = F.regexp_extract_all(F.lower("nome_fantasia"), F.lit(r"[\p{L}\p{N}]+"), 0)
    tokenized = materialize(
        filter_records_with_valid_key(
            records.filter(F.trim("nome_fantasia") != "")
        ).select(
            "cnpj",
            (company_of("cnpj").cast("int") % HOLDOUT_MODULUS == 0).alias("is_test"),
            division_of(clean_primary_code("cnae_fiscal_principal")).alias("division"),
            words.alias("words"),
        )
    )
    labels = tokenized.groupBy("cnpj", "is_test").agg(
        F.min("division").alias("division")
    )
    words_by_key = tokenized.select("cnpj", F.explode("words").alias("word")).distinct()
    training_labels = labels.filter(~F.col("is_test") & F.col("division").isNotNull())

    # Safe to collect: there are at most 100 divisions.
    division_counts = dict(training_labels.groupBy("division").count().collect())
    prior_by_division = {
        division: count / sum(division_counts.values())
        for division, count in sorted(division_counts.items())
    }
    priors = F.lit(
        [prior_by_division.get(f"{number:02d}", 0.0) for number in range(100)]
    )
    prior = F.get(priors, F.col("division").cast("int"))
    word_weights = (
        spread_join(words_by_key, training_labels, ["cnpj"], "word")
        .groupBy("word", "division")
        .agg(F.log1p(F.count("*") / (SMOOTHING * prior)).alias("weight"))
    )
    predictions = (
        spread_join(words_by_key, materialize(word_weights), ["word"], "cnpj")
        .groupBy("cnpj", "division")
        .agg((F.log(prior) + F.sum("weight")).cast("decimal(18, 9)").alias("score"))
        .groupBy("cnpj")
        .agg(F.max(F.struct("score", "division"))["division"].alias("best"))
    )
    most_frequent_division = F.lit(
        max(prior_by_division, key=prior_by_division.get, default=None)
    ).cast("string")
    return labels.join(predictions, "cnpj", "left").select(
        "cnpj",
        "division",
        "is_test",
        F.coalesce("best", most_frequent_division).alias("predicted_division"),
    )
