"""Readers and writers for beneficiary tables."""

from cohortlens.sources.parquet import (
    SchemaMismatch,
    check_schema,
    read_beneficiary,
    read_years,
    stream_beneficiary,
)

__all__ = ["SchemaMismatch", "check_schema", "read_beneficiary", "read_years", "stream_beneficiary"]
