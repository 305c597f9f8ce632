"""Reading sources and publishing warehouse tables."""

from tarmac.sources.scan import FileSource, JdbcSource, source_scan

__all__ = ["FileSource", "JdbcSource", "source_scan"]
