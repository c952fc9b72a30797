"""Mapping between recipe column names and the keys used in CSV headers and JSON objects."""

from collections.abc import Sequence

from pyspark.sql import Column

FIELD_TO_KEY = {
    "title": "title",
    "directions": "directions",
    "link": "link",
    "source": "source",
    "ner": "NER",
    "site": "site",
}
REQUIRED_FIELDS = ("title", "link", "source", "site", "ner")


def get_field_keys(fields: Sequence[str]) -> tuple[str, ...]:
    """Return the keys used for the given fields in files and messages.

    Non-standard fields, such as ``servings``, map to themselves.
    """
    return tuple(FIELD_TO_KEY.get(field, field) for field in fields)


def field_columns(record: Column, fields: Sequence[str]) -> list[Column]:
    """Extract one column per field from a struct or map indexed by source key."""
    return [
        record[key].alias(field) for field, key in zip(fields, get_field_keys(fields))
    ]
