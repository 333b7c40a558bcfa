"""Builders for small hand-made raw tables."""

from __future__ import annotations

from tessera.schemas import RAW_NAMES, RAW_SCHEMA

# Constant filler values for the columns a case does not set (made up for the tests).
DEFAULTS = {
    "customer_id": 1, "age": 40, "gender": "Female", "marital_status": "Single",
    "education_level": "Bachelor", "geographic_information": "Goa", "occupation": "Clerk",
    "income_level": 50000, "behavioral_data": "loyal", "purchase_history": "01-01-2020",
    "interactions_with_customer_service": "Phone", "insurance_products_owned": "policy1",
    "coverage_amount": 100000, "premium_amount": 100, "policy_type": "Group",
    "customer_preferences": "Email", "preferred_communication_channel": "Email",
    "preferred_contact_time": "Morning", "preferred_language": "English",
    "segmentation_group": "Segment1",
}


def raw_rows(spark, rows: list[dict]):
    """A RAW DataFrame from partial rows; unspecified columns take DEFAULTS."""
    full = [tuple(r.get(c, DEFAULTS[c]) for c in RAW_NAMES) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)
