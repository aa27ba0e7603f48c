"""Topic clustering of unrecognised inputs, to find candidates for new intents."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    PCA,
    CountVectorizer,
    HashingTF,
    Normalizer,
    StandardScaler,
    StopWordsRemover,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from turnwise.functions.columns import nested_literal
from turnwise.functions.text import words
from turnwise.operators.latest import top_per_group
from turnwise.plans.dialogue.not_understood import count_unrecognised_phrases
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize

NO_TOPIC = -1

# Greetings and filler words in help-desk chats that carry no topic information.
CHAT_STOP_WORDS = (
    "afternoon anyone bonjour evening good handles hello help hey hi mind morning need never ok "
    "okay please sorry tell thank thanks um want"
).split()

# Maximum vocabulary size and minimum document frequency (as a fraction of phrases) for the
# co-occurrence analysis. All other words are encoded individually with feature hashing.
_RELATED_WORDS = 500
_MIN_WORD_SHARE = 0.005
_NUM_HASHED_FEATURES = 4_096


def assign_topics(phrases: DataFrame, max_topics: int = 30) -> DataFrame:
    """Add each phrase's ``words`` (minus stop words) and ``topic_id`` (``NO_TOPIC`` if no words).

    The inputs are too short to compare by word overlap, so frequent words are projected onto the
    principal components that capture above-chance co-occurrence. Phrases are clustered on these
    components and their hashed rare words, weighted by ``inputs``.

    There is one topic per component, plus one. Phrases with only rare words are clustered
    separately, with an extra topic for each phrase that has at least ``1 / max_topics`` of the
    inputs.
    """
    stop_words = [*CHAT_STOP_WORDS, "0"]
    for language in ("english", "french"):
        stop_words += StopWordsRemover.loadDefaultStopWords(language)
    content_words = array_except(
        words("phrase"), nested_literal(stop_words, "array<string>")
    )
    tokenized = materialize(phrases.withColumn("words", content_words))
    unassigned = tokenized.filter(size("words") == 0).withColumn(
        "topic_id", lit(NO_TOPIC)
    )
    tokenized = tokenized.filter(size("words") > 0)
    num_phrases, total_inputs = tokenized.agg(count("*"), F.sum("inputs")).first()
    if not num_phrases:
        return unassigned

    min_doc_freq = max(_MIN_WORD_SHARE * num_phrases, 2)
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="bag", vocabSize=_RELATED_WORDS
    )
    vectorizer = vectorizer.setMinDF(min_doc_freq).fit(tokenized)
    rare_words = array_except(
        "words", nested_literal(vectorizer.vocabulary, "array<string>")
    )
    hasher = HashingTF(
        inputCol="rare", outputCol="hashed", numFeatures=_NUM_HASHED_FEATURES
    )
    features = hasher.transform(tokenized.withColumn("rare", rare_words))
    feature_cols = ["hashed"]
    num_components = 0
    if vectorizer.vocabulary:
        count_vectors = vectorizer.transform(features)
        feature_cols = ["leading", "hashed"]
        features, num_components = _project_onto_principal_components(
            count_vectors, num_phrases, len(vectorizer.vocabulary), max_topics - 2
        )
    features = VectorAssembler(inputCols=feature_cols, outputCol="both").transform(
        features
    )
    features = Normalizer(inputCol="both", outputCol="features").transform(features)

    is_rare_only = size("rare") == size("words")
    frequent_phrase_count = count_if(col("inputs") * max_topics >= total_inputs)
    num_rare_topics = min(
        features.filter(is_rare_only).agg(frequent_phrase_count).first()[0] + 1,
        max_topics - num_components - 1,
    )
    frequent_word_clusters = _cluster(
        features.filter(~is_rare_only), 0, num_components + 1
    )
    rare_word_clusters = _cluster(
        features.filter(is_rare_only), num_components + 1, num_rare_topics
    )
    return (
        frequent_word_clusters.union(rare_word_clusters)
        .select(*unassigned.columns)
        .union(unassigned)
    )


def _cluster(features: DataFrame, first_id: int, num_topics: int) -> DataFrame:
    if num_topics < 2:
        return features.withColumn("topic_id", lit(first_id))
    kmeans = KMeans(
        k=num_topics, predictionCol="topic_id", weightCol="inputs", maxIter=15, seed=0
    )
    # The block solver fails if there are fewer distinct points than topics.
    kmeans.setSolver("row")
    return (
        kmeans.fit(features)
        .transform(features)
        .withColumn("topic_id", col("topic_id") + first_id)
    )


def _project_onto_principal_components(
    count_vectors: DataFrame, num_phrases: int, vocab_size: int, max_components: int
) -> tuple[DataFrame, int]:
    """Add the ``leading`` principal components above the noise threshold and return their count.

    The threshold is the Marchenko-Pastur bound on a component's variance for uncorrelated words.
    """
    scaled = (
        StandardScaler(inputCol="bag", outputCol="scaled")
        .fit(count_vectors)
        .transform(count_vectors)
    )
    pca_model = PCA(
        k=min(max_components, vocab_size), inputCol="scaled", outputCol="all"
    ).fit(scaled)
    noise_threshold = (1 + math.sqrt(vocab_size / num_phrases)) ** 2 / vocab_size
    num_components = max(
        int((pca_model.explainedVariance.toArray() > noise_threshold).sum()), 1
    )
    slicer = VectorSlicer(
        inputCol="all", outputCol="leading", indices=range(num_components)
    )
    return slicer.transform(pca_model.transform(scaled)), num_components


def describe_topics(assignments: DataFrame, num_top_words: int = 8) -> DataFrame:
    """Return each topic's top words, most frequent phrase, and phrase and input counts."""
    word_counts = assignments.select(
        "topic_id", "inputs", explode("words").alias("word")
    )
    word_counts = word_counts.groupBy("topic_id", "word").agg(
        F.sum("inputs").alias("count")
    )
    top_words = (
        top_per_group(
            word_counts, ["topic_id"], [desc("count"), "word"], num_top_words, "place"
        )
        .groupBy("topic_id")
        .agg(sort_array(collect_list(struct("place", "word")))["word"].alias("typical"))
    )
    topic_stats = assignments.groupBy("topic_id").agg(
        min_by("phrase", struct(-col("inputs"), "phrase")).alias("example"),
        count("*").alias("phrases"),
        F.sum("inputs").alias("inputs"),
    )
    return topic_stats.join(top_words, "topic_id", "left").select(
        "topic_id",
        coalesce("typical", array()).alias("typical_words"),
        "example",
        "phrases",
        "inputs",
    )


def unrecognised_input_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unrecognised inputs into topics and return each topic with its top words."""
    phrases = count_unrecognised_phrases(
        read_table(spark, data_dir, "conversation_details")
    )
    return describe_topics(assign_topics(phrases))
