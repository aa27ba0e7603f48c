"""Feature engineering helpers shared by the models."""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, get, lit, transform

from turnwise.functions.columns import ColumnOrName

FIRST_SCORED_DATE = date(2024, 3, 11)


def categorical_term(name: str, value: ColumnOrName) -> Column:
    """Encode a categorical feature as the term ``<name>=value``, or ``<name>`` if it is null."""
    return concat_ws("=", lit(f"<{name}>"), value)


def bigrams(words_column: str) -> Column:
    """Return bigram terms pairing each word with the preceding word."""
    return transform(
        words_column,
        lambda word, index: concat_ws(
            " ", lit("+"), get(words_column, index - 1), word
        ),
    )


def hash_terms(
    df: DataFrame, terms: Column, num_features: int, binary: bool = True
) -> DataFrame:
    """Add a ``features`` vector. Feature hashing needs no vocabulary and handles unseen terms."""
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=binary
    )
    return hasher.transform(df.withColumn("terms", terms)).drop("terms")
