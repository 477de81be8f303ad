"""Readers and writers with declared schemas."""

from offerlens.sources.tables import (
    OFFER_SCORES_SCHEMA,
    PORTFOLIO_SCHEMA,
    PROFILE_SCHEMA,
    TRANSCRIPT_SCHEMA,
    read_feature_table,
    read_indexed_csv,
    read_table,
    read_tables,
)
from offerlens.sources.sinks import (
    write_evaluation,
    write_predictions,
    write_splits,
    write_table,
)
