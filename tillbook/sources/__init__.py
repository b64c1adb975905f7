"""Reading the sales-document extracts and curating them."""

from tillbook.sources.tables import (
    Sources,
    current_versions,
    read_sources,
    read_table,
)

__all__ = ["Sources", "current_versions", "read_sources", "read_table"]
