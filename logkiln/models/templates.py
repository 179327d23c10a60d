"""The templates behind free-text messages: ``lookup for <*> gave <*> hits``.

A word is taken to be a parameter if it holds a digit, if it is rare while most of its message is not, or if
many different words stand in its place between the same other words. Learning works on distinct word
sequences, which are far fewer than events, and matches them by hash, never pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

from logkiln.functions.json_values import to_compact_json
from logkiln.operators.grouping import lookup
from logkiln.operators.records import LOG_ORDER
from logkiln.scratch import materialize, materialize_with_count

WILDCARD = "<*>"


def _words(message_col: str) -> Column:
    return regexp_extract_all(coalesce(message_col, lit("")), lit(r"(?U)\S+"), 0)


def _count_fixed_words(template_col: str) -> Column:
    return size(array_remove(template_col, WILDCARD))


def _slots(shapes: DataFrame) -> DataFrame:
    """Explode each distinct template into one narrow row per word; ``context`` is a hash of all its other words."""
    word_hashes = transform("template", lambda word, index: xxhash64(index, word))
    template_hash = aggregate(
        word_hashes, xxhash64(size("template")), lambda acc, x: acc.bitwiseXOR(x)
    )
    templates = shapes.groupBy("template").agg(F.sum("events").alias("events"))
    hashed_templates = templates.withColumns(
        {"id": _id(), "whole": template_hash, "fixed": _count_fixed_words("template")}
    )
    slots = hashed_templates.select(
        "id", "whole", "fixed", "events", posexplode("template").alias("index", "word")
    )
    return slots.withColumn(
        "context", col("whole").bitwiseXOR(xxhash64("index", "word"))
    )


def _id() -> Column:
    return md5(array_join("template", " "))


def _apply_wildcards(shapes: DataFrame, positions: DataFrame) -> DataFrame:
    """Replace words with wildcards at the ``indexes`` that ``positions`` lists for each template ``id``."""
    masked_template = transform(
        "template",
        lambda word, index: when(array_contains("indexes", index), WILDCARD).otherwise(
            word
        ),
    )
    joined = shapes.withColumn("id", _id()).join(positions, "id", "left")
    return materialize(
        joined.select("shape", masked_template.alias("template"), "events")
    )


def _find_rare_positions(slots: DataFrame, min_events: int) -> DataFrame:
    fixed_slots = slots.filter(col("word") != WILDCARD)
    rare_words = (
        fixed_slots.groupBy("word")
        .agg(F.sum("events").alias("uses"))
        .filter(col("uses") < min_events)
    )
    positions = (
        lookup(fixed_slots, rare_words, ["word"])
        .groupBy("id", "fixed")
        .agg(collect_list("index").alias("indexes"))
    )
    return positions.filter("2 * size(indexes) <= fixed").drop("fixed")


def _find_variable_positions(slots: DataFrame, min_variants: int) -> DataFrame:
    is_wildcard = col("word") == WILDCARD
    is_variable = (count("*") >= min_variants) | (
        bool_or(is_wildcard) & (count("*") > 1)
    )
    variable_contexts = (
        slots.groupBy("context").agg(is_variable.alias("varies")).filter("varies")
    )
    variable_slots = lookup(slots.filter(~is_wildcard), variable_contexts, ["context"])
    positions = variable_slots.groupBy("id", "fixed").agg(
        collect_list("index").alias("indexes")
    )
    return positions.filter("size(indexes) < fixed").drop("fixed")


def mine_message_templates(
    events: DataFrame, min_variants: int = 4, min_events: int = 2
) -> DataFrame:
    """Return each event's ``template``, its ``parameters`` as a JSON array, and the template's event count.

    A position becomes a parameter once ``min_variants`` distinct words occur in it, and a word is rare if it
    occurs fewer than ``min_events`` times. Events without a message share the empty template.
    """
    masked_message = regexp_replace(
        array_join("words", " "), r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*", WILDCARD
    )
    messages = events.select(*LOG_ORDER, _words("message").alias("words")).withColumn(
        "shape", masked_message
    )
    messages = materialize(messages)
    shapes = messages.groupBy("shape").agg(count("*").alias("events"))
    shapes = materialize(shapes.withColumn("template", _words("shape")))

    shapes = _apply_wildcards(shapes, _find_rare_positions(_slots(shapes), min_events))
    while True:
        # A new wildcard can make more templates mergeable. Each pass removes fixed words, so the loop terminates.
        positions, num_changed = materialize_with_count(
            _find_variable_positions(_slots(shapes), min_variants)
        )
        if not num_changed:
            break
        shapes = _apply_wildcards(shapes, positions)

    shapes = shapes.withColumn("template_id", _id())
    template_counts = shapes.groupBy("template_id").agg(
        F.sum("events").alias("template_events")
    )
    parameters = F.filter("words", lambda _, index: get("template", index) == WILDCARD)
    return (
        lookup(messages, lookup(shapes, template_counts, ["template_id"]), ["shape"])
        .withColumn("parameters", to_compact_json(parameters))
        .withColumn("template", array_join("template", " "))
        .select(*LOG_ORDER, "template_id", "template", "parameters", "template_events")
    )
