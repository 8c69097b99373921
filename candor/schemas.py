"""Schemas for the review record and the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Review fields parsed from a list page.
BLOCK_TYPES = {
    "id": "bigint",
    "uid": "string",
    "rating": "double",
    "review_month": "string",
    "review_day": "int",
    "review_year": "int",
    "review": "string",
}

# Author fields parsed from a profile page: name, years of membership, level and rating histogram.
PROFILE_TYPES = {
    "user_id": "string",
    "member_year": "double",
    "user_level": "double",
    "excellent": "double",
    "very_good": "double",
    "average": "double",
    "poor": "double",
    "terrible": "double",
}

REVIEW_TYPES = {**BLOCK_TYPES, **PROFILE_TYPES}

BLOCK_COLUMNS = list(BLOCK_TYPES)
PROFILE_COLUMNS = list(PROFILE_TYPES)
REVIEW_COLUMNS = list(REVIEW_TYPES)

# Numeric features, in the order they appear after the term features in a feature vector.
NUMERIC_FEATURES = [
    "rating",
    "member_year",
    "excellent",
    "very_good",
    "average",
    "poor",
    "terrible",
]

# Sparse feature vector columns: the indices of non-zero entries in ascending order, and their values.
VECTOR = ["slots", "weights"]


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


TABLE_SCHEMAS = {
    "trust_requests": "request_id bigint, location_id bigint, business_id bigint, requested_at timestamp",
    "list_pages": (
        "fetch_id bigint, location_id bigint, business_id bigint, page_offset int, fetched_at timestamp, html string"
    ),
    "detail_pages": (
        "fetch_id bigint, location_id bigint, business_id bigint, review_id bigint, fetched_at timestamp, html string"
    ),
    "profile_pages": "fetch_id bigint, uid string, fetched_at timestamp, html string",
    "site_pages": "copy_id bigint, url_path string, html string",
    "review_archive": (
        f"row_id bigint, location_id bigint, business_id bigint, {to_ddl(REVIEW_TYPES)}, "
        "is_training boolean, loaded_at timestamp"
    ),
    "training_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "feature_lines": "line_id bigint, request_id bigint, is_training boolean, line_text string",
    "score_log": (
        "score_id bigint, request_id bigint, business_id bigint, id bigint, ranking_score double, scored_at timestamp"
    ),
    "stop_words": "word string",
    "model_terms": "term string, slot bigint, idf double",
    "model_vectors": "vector_id bigint, alpha double, entries array<struct<slot: bigint, weight: double>>",
}


def require_review_columns(reviews: DataFrame) -> DataFrame:
    """Return ``reviews`` if it has all fifteen review columns with the expected types, else raise ``ValueError``."""
    actual_types = dict(reviews.dtypes)
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in REVIEW_TYPES.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise ValueError("not a review table: " + "; ".join(mismatches))
    return reviews
