"""Column expressions for tags, words, labels and other text fields of pins and interactions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.schema import ENGAGEMENT_KINDS, SAVE_LOCATION_PREFIX


def split_tags(tag_list: Column) -> Column:
    """Split a comma-separated tag list, preserving whitespace, empty tags and duplicates."""
    return F.split(tag_list, ",")


def distinct_tags(tag_list: Column) -> Column:
    """Normalize tags for analysis: trim, lowercase, deduplicate and drop empty tags."""
    trimmed = F.transform(split_tags(F.lower(tag_list)), lambda tag: F.trim(tag))
    return F.array_remove(F.array_distinct(trimmed), "")


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens in a string."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def strip_location_label(location: Column) -> Column:
    """Remove every occurrence of the producer's label from a save location."""
    return F.replace(location, F.lit(SAVE_LOCATION_PREFIX), F.lit(""))


def contains_ignore_case(text: Column, term: str) -> Column:
    """Check whether ``text`` contains the literal ``term``, ignoring case. False for null."""
    return F.coalesce(F.contains(F.lower(text), F.lower(F.lit(term))), F.lit(False))


def pin_id() -> Column:
    """Return ``unique_id``, or null if it is empty and therefore not a usable identifier."""
    return F.nullif(F.col("unique_id"), F.lit(""))


def has_pin_id() -> Column:
    """Return a predicate matching rows whose ``unique_id`` is neither null nor empty."""
    return F.col("unique_id") != ""


def has_image_url() -> Column:
    """Return a predicate matching rows whose ``image_src`` is a URL, not placeholder text."""
    return F.col("image_src").startswith("http")


def is_kind(*kinds: str) -> Column:
    """Check whether an interaction's lowercased ``kind`` is in ``kinds``. False for null."""
    return F.coalesce(F.lower("kind").isin(*kinds), F.lit(False))


def is_engagement() -> Column:
    """Check whether an interaction is a click, save or share."""
    return is_kind(*ENGAGEMENT_KINDS)


def fingerprint(*columns: Column | str) -> Column:
    """Hash columns with SHA-256 to avoid shuffling long strings. Null and empty hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
