"""Dashboard datasets and the JSON document they are serialized to."""
