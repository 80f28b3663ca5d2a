"""Declared schemas. Text inputs are always read with these; nothing is inferred."""

EDGE_SCHEMA = "src bigint, dst bigint"
PATH_SCHEMA = "src bigint, mid bigint, dst bigint"
