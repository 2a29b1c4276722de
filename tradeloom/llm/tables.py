"""Schemas for the text tables."""

from tradeloom.sources.tables import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = TableSpec("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})
CONVERSATIONS = TableSpec(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)
