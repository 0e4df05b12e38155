"""Landed sources as tables, file readers and writers, and JDBC access."""
