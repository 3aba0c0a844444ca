"""Readers and writers: exports, manuals, warehouse tables, published results and the audit log."""
