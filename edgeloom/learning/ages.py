"""Predict a person's age from the ages of their neighbours in the social graph."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.ages import OLDEST, YOUNGEST, plausible_age
from edgeloom.graph import Graph, reversed_edges
from edgeloom.learning.celebrities import neighbour_weights
from edgeloom.learning.linear import LinearScore, cross_fit, assign_fold
from edgeloom.operators.joins import lookup
from edgeloom.operators.social import FRIEND
from edgeloom.workspace import checkpoint

# Fallback prediction when there are no known ages to train on.
DEFAULT_AGE = 40.0

# Base weight, as a fraction of one friend, so a contact fold with no friends still contributes.
_FRIENDLESS_WEIGHT = 0.1


def predict_ages(graph: Graph) -> DataFrame:
    """Return ``(id, known_age, predicted_age)`` for every person in a well-formed social graph.

    Uses ridge regression on the ages of friends and other contacts, with two-fold cross-fitting:
    each model is trained only on the persons in one fold and predicts for the other. A person's
    age therefore cannot leak into their own prediction, either as a label or through a neighbour,
    and the error against the known ages is out-of-sample.

    Training features cover only one fold of each person's contacts, so inference also scores each
    contact fold separately. The prediction is the mean of the two scores, weighted by the friends
    in each fold. High-degree vertices are down-weighted.
    """
    known_age = plausible_age(F.col("age")).alias("known_age")
    persons = checkpoint(
        graph.vertices.select("id", known_age, assign_fold("id").alias("half"))
    )
    contacts = checkpoint(_get_known_age_contacts(graph.edges, persons))

    person_folds = persons.withColumn("contact_half", F.explode(F.lit([False, True])))
    fold_features = checkpoint(_with_features(person_folds, contacts))
    feature_cols = [
        name for name in fold_features.columns if name not in person_folds.columns
    ]
    fold_prediction = cross_fit(
        LinearRegression(regParam=0.01),
        fold_features.filter("half = contact_half").withColumnRenamed(
            "known_age", "label"
        ),
        feature_cols,
        LinearScore(DEFAULT_AGE, {}),
    )
    mean = _weighted_mean(fold_prediction, 1 / F.col("doubt") - 1 + _FRIENDLESS_WEIGHT)
    predicted_age = F.least(F.greatest(mean, F.lit(YOUNGEST)), F.lit(OLDEST)).alias(
        "predicted_age"
    )
    return fold_features.groupBy("id", "known_age").agg(predicted_age)


def _get_known_age_contacts(edges: DataFrame, persons: DataFrame) -> DataFrame:
    """Return ``(id, contact, is_friend, age, weight)`` for contacts of known age, in either direction."""
    bidirectional = edges.unionByName(reversed_edges(edges)).filter(
        F.col("src") != F.col("dst")
    )
    pairs = bidirectional.groupBy(
        F.col("src").alias("id"), F.col("dst").alias("contact")
    )
    pairs = pairs.agg(
        F.some(F.col("relationship").eqNullSafe(FRIEND)).alias("is_friend")
    )
    weights = neighbour_weights(pairs := checkpoint(pairs))
    ages = persons.select("id", "known_age").dropna().join(weights, "id")
    return lookup(pairs, ages.toDF("contact", "age", "weight"), "contact")


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))


def _with_features(persons: DataFrame, contacts: DataFrame) -> DataFrame:
    friend_age = F.when(F.col("is_friend"), F.col("age"))
    weight = F.col("weight")
    # The exact median needs only one counter per distinct age, regardless of the number of friends.
    contact_stats = contacts.groupBy(
        "id", assign_fold("contact").alias("contact_half")
    ).agg(
        F.sum(F.when(F.col("is_friend"), weight)).alias("friends"),
        F.percentile(friend_age, 0.5, F.ceil(100 * weight)).alias("friend_median"),
        _weighted_mean(friend_age, weight).alias("friend_mean"),
        _weighted_mean(F.col("age"), weight).alias("contact_mean"),
    )
    uncertainty = 1 / (1 + F.zeroifnull("friends"))
    has_no_friends = F.isnull("friend_mean").cast("double")
    features = {
        "friend_median": F.zeroifnull("friend_median"),
        "friend_mean": F.zeroifnull("friend_mean"),
        "contact_mean": F.zeroifnull("contact_mean"),
        "doubt": uncertainty,
        "doubted_friend_mean": uncertainty * F.zeroifnull("friend_mean"),
        "friendless": has_no_friends,
        "friendless_contact_mean": has_no_friends * F.zeroifnull("contact_mean"),
        "alone": F.isnull("contact_mean").cast("double"),
    }
    feature_cols = [feature.alias(name) for name, feature in features.items()]
    return persons.join(contact_stats, ["id", "contact_half"], "left").select(
        *persons.columns, *feature_cols
    )
