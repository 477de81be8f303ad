"""Column expressions used by the operators. All run inside the JVM."""

from offerlens.functions.scalar import (
    EVENT_NAMES,
    clip,
    coerce_numeric,
    date_to_epoch,
    keyed_normal,
    keyed_uniform,
    list_literal_elements,
    name_labels,
    parse_payload,
)

__all__ = [
    "EVENT_NAMES", "clip", "coerce_numeric", "date_to_epoch", "keyed_normal", "keyed_uniform",
    "list_literal_elements", "name_labels", "parse_payload",
]
