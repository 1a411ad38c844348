"""Entity resolution for client records, trained on pairs labelled by data stewards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.domain import null_if_placeholder_birth_date
from tallyward.functions.text import null_if_empty
from tallyward.learning import logistic
from tallyward.learning.common import report_model_metrics
from tallyward.operators.skew import lookup_join
from tallyward.sources.scratch import materialize
from tallyward.sources.warehouse import Warehouse

MODEL = "ml.match_model"
HOLDOUT_MODULUS = 5


def _feature_conditions() -> dict[str, Column]:
    """Build comparison features for records ``a`` and ``b``. All are symmetric, so pair order does not matter."""
    a, b = F.col("a"), F.col("b")

    def is_exact_match(field: str) -> Column:
        return a[field] == b[field]

    def is_fuzzy_match(field: str, max_edits: int = 2) -> Column:
        return F.levenshtein(a[field], b[field], max_edits) >= 0

    names_swapped = (a["first_name"] == b["last_name"]) & (
        a["last_name"] == b["first_name"]
    )
    is_prefix_match = a["first_name"].startswith(b["first_name"]) | b[
        "first_name"
    ].startswith(a["first_name"])
    first_name_matches = is_fuzzy_match("first_name") | is_prefix_match | names_swapped
    # Relatives may share an address or email, and unrelated people a name; true duplicates tend to share both.
    contact_matches = is_exact_match("email") | is_exact_match("postal_code")
    return {
        **{
            f"same_{field}": is_exact_match(field)
            for field in ("first_name", "last_name", "born", "email", "postal_code")
        },
        "same_province": is_exact_match("province"),
        "same_advisor": is_exact_match("advisor_id"),
        "first_name_fits": first_name_matches,
        "last_name_fits": is_fuzzy_match("last_name") | names_swapped,
        "birth_date_close": is_fuzzy_match("born"),
        "birth_date_unknown": a["born"].isNull() | b["born"].isNull(),
        "first_name_and_birth_date": first_name_matches & is_exact_match("born"),
        "first_name_and_contact": first_name_matches & contact_matches,
        "birth_date_and_contact": is_exact_match("born") & contact_matches,
    }


def build_match_features(pairs: DataFrame, clients: DataFrame) -> DataFrame:
    """Add match features to pairs of ``client_id_a`` and ``client_id_b``. Pairs with an unknown ID are dropped."""
    client_attributes = F.struct(
        *[
            F.lower(null_if_empty(name)).alias(name)
            for name in ("first_name", "last_name", "email", "province")
        ],
        null_if_placeholder_birth_date("date_of_birth").cast("string").alias("born"),
        F.when(F.col("postal_code_valid"), F.col("postal_code")).alias("postal_code"),
        "advisor_id",
    )
    joined_df = pairs
    for side in "ab":
        join_key = f"client_id_{side}"
        lookup_df = clients.select(
            F.col("client_id").alias(join_key), client_attributes.alias(side)
        )
        joined_df = lookup_join(
            joined_df, lookup_df, [join_key], "inner", keys_from=pairs
        )
    return joined_df.select(
        *pairs.columns, *logistic.to_feature_columns(_feature_conditions())
    )


def score_matches(warehouse: Warehouse, features_df: DataFrame) -> DataFrame:
    """Add the saved model's ``match_score`` and ``predicted_same`` to the output of ``build_match_features``."""
    scored_df = features_df.withColumn(
        "match_score", logistic.probability(warehouse.read(MODEL))
    )
    return scored_df.withColumn("predicted_same", F.col("match_score") >= 0.5)


def train_match_model(
    warehouse: Warehouse, reviews: DataFrame, clients: DataFrame
) -> DataFrame:
    """Train on labelled reviews, save the model, and score the unlabelled and holdout reviews."""
    examples = materialize(build_match_features(reviews, clients))
    should_score = F.col("same_person").isNull() | (
        F.col("review_id") % HOLDOUT_MODULUS == 0
    )
    feature_cols = examples.columns[len(reviews.columns) :]
    warehouse.replace(
        MODEL, logistic.fit(examples.filter(~should_score), feature_cols, "same_person")
    )
    scored_df = score_matches(warehouse, examples.filter(should_score)).drop(
        *feature_cols
    )
    report_model_metrics(
        warehouse,
        MODEL,
        logistic.compute_classification_metrics(
            scored_df, "match_score", "same_person"
        ),
    )
    return scored_df
