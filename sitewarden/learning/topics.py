"""Topic extraction for recurring defects in inspection notes.

A note combines findings, locations and boilerplate such as 'quote to follow'. Boilerplate is by
far the most frequent text but has few variants, whereas findings have many. Topics are therefore
fitted on the *distinct* clauses, using spherical k-means on their hashed terms, and each note is
assigned to the nearest topic. A clause that makes up an entire note is certain to be a finding,
so its weight increases with the number of such notes.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.draws import DEFAULT_SEED
from sitewarden.functions.text import words
from sitewarden.model import Model
from sitewarden.operators.groups import top_k_per_group
from sitewarden.operators.relationships import with_dimensions
from sitewarden.schema import EQUIPMENT, INSPECTIONS
from sitewarden.sources.workspace import materialize

_NUM_HASH_FEATURES = 2**14
_MAX_LABEL_TERMS = 4

# English stop words. Negations are not listed because they help describe a defect.
_STOP_WORDS = (
    "a an and are as at be by for has in is it its of on the to was with".split()
)


def extract_note_topics(
    model: Model, topics: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the `top_terms`, note count and share of notes per equipment type and topic.

    Every note on known equipment with at least one word gets a topic, so shares sum to 1 per type.
    """
    notes = materialize(count_normalized_notes(model))
    total_notes = notes.agg(F.sum("notes")).first()[0]
    if total_notes is None:
        placeholders = {
            "topic": F.lit(0),
            "top_terms": F.lit(""),
            "note_count": F.col("notes"),
        }
        return _with_topic_shares(notes.withColumns(placeholders))

    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    clauses = hasher.transform(_weighted_clauses(notes, total_notes))
    topic_model = KMeans(
        k=topics,
        seed=seed,
        distanceMeasure="cosine",
        weightCol="weight",
        predictionCol="topic",
    ).fit(clauses)
    assigned = topic_model.transform(
        hasher.transform(notes.withColumn("terms", _extract_terms("wording")))
    )
    counts = assigned.groupBy("equipment_type", "topic").agg(
        F.sum("notes").alias("note_count")
    )
    return _with_topic_shares(
        counts.join(
            _build_topic_labels(topic_model.transform(clauses)), "topic", "left"
        )
    )


def count_normalized_notes(model: Model) -> DataFrame:
    """Count `notes` per equipment type and normalised text (`wording`), ignoring digits."""
    with_notes = model.where(INSPECTIONS, F.col("notes").rlike(r"\p{L}"))
    enriched = with_dimensions(
        with_notes, INSPECTIONS, [EQUIPMENT["equipment_type"]], keep_orphans=False
    )
    normalized_text = F.regexp_replace(F.lower("notes"), r"\d+", " ").alias("wording")
    return enriched.groupBy("equipment_type", normalized_text).agg(
        F.count("*").alias("notes")
    )


def _extract_terms(text_col: str) -> Column:
    """Return the sorted distinct words without stop words, or all words if none would remain."""
    content_words = F.array_except(words(text_col), F.lit(_STOP_WORDS))
    return F.sort_array(
        F.when(F.size(content_words) > 0, content_words).otherwise(words(text_col))
    )


def _weighted_clauses(notes: DataFrame, total_notes: int) -> DataFrame:
    """Return the `terms` and `weight` of each distinct clause.

    The weight is 1 plus the clause count times the share of notes consisting only of that clause.
    """
    exploded = notes.select(
        "notes",
        _extract_terms("wording").alias("whole"),
        F.explode(F.split("wording", r"[.,;:!?\n]")).alias("clause"),
    )
    standalone_count = F.sum(
        F.when(F.col("terms") == F.col("whole"), F.col("notes")).otherwise(0)
    )
    tokenized = exploded.where(F.col("clause").rlike(r"\p{L}")).withColumn(
        "terms", _extract_terms("clause")
    )
    clauses = materialize(
        tokenized.groupBy("terms").agg(standalone_count.alias("alone")).sort("terms")
    )
    return clauses.select(
        "terms", (1 + clauses.count() / total_notes * F.col("alone")).alias("weight")
    )


def _build_topic_labels(clauses: DataFrame) -> DataFrame:
    """Label each topic with its top terms, keeping those with at least half the maximum weight."""
    grouped_terms = clauses.withColumn("term", F.explode("terms")).groupBy(
        "topic", "term"
    )
    term_weights = grouped_terms.agg(F.round(F.sum("weight"), 6).alias("weight"))
    top_terms = top_k_per_group(
        term_weights, ["topic"], [F.desc("weight"), "term"], _MAX_LABEL_TERMS, "rank"
    )
    meets_threshold = 2 * F.col("weight") >= F.max("weight").over(
        Window.partitionBy("topic")
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "term")))
    return (
        top_terms.withColumn("is_telling", meets_threshold)
        .where("is_telling")
        .groupBy("topic")
        .agg(F.array_join(ranked["term"], " ").alias("top_terms"))
    )


def _with_topic_shares(counts: DataFrame) -> DataFrame:
    type_total = F.sum("note_count").over(Window.partitionBy("equipment_type"))
    share = (F.col("note_count") / type_total).alias("share")
    return counts.select("equipment_type", "topic", "top_terms", "note_count", share)
